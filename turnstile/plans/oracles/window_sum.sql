-- Sum and count of usable samples of each firewall period-sum series over (t - 300 s, t].
WITH p AS (
  SELECT metric,
         map_from_entries(list_sort(list_filter(map_entries(CAST(json(labels) AS MAP(VARCHAR, VARCHAR))),
                                                lambda e: e.value <> ''))) AS lm,
         ts, value
  FROM samples
  WHERE metric IN ('aws_wafv2_blocked_requests_sum', 'aws_wafv2_counted_requests_sum',
                   'aws_wafv2_allowed_requests_sum')
    AND value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT metric, CAST(lm AS VARCHAR) AS sk, any_value(lm) AS lm, ts, value
  FROM p GROUP BY metric, sk, ts, value
), g AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)),
                                INTERVAL 1 MINUTE)) AS t
  FROM samples
)
SELECT d.metric, any_value(d.lm) AS labels, g.t AS eval_ts, sum(d.value) AS total, count(*) AS n
FROM d JOIN g ON d.ts > g.t - INTERVAL 300 SECOND AND d.ts <= g.t
GROUP BY d.metric, d.sk, g.t
