-- Counter growth over trailing five-minute windows.
-- Brute force: each window (t - 300 s, t] joined to its raw samples; resets from the global
-- predecessor of each sample when that predecessor lies in the same window.
WITH p AS (
  SELECT metric,
         map_from_entries(list_sort(list_filter(map_entries(CAST(json(labels) AS MAP(VARCHAR, VARCHAR))),
                                                lambda e: e.value <> ''))) AS lm,
         ts, value
  FROM samples
  WHERE regexp_matches(metric, '(_total|_count|_sum|_bucket)$') AND NOT starts_with(metric, 'aws_')
    AND value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT metric, CAST(lm AS VARCHAR) AS sk, any_value(lm) AS lm, ts, any_value(value) AS value
  FROM p GROUP BY metric, sk, ts
), l AS (
  SELECT *, lag(ts) OVER w AS pts, lag(value) OVER w AS pv
  FROM d WINDOW w AS (PARTITION BY metric, sk ORDER BY ts)
), g AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)),
                                INTERVAL 1 MINUTE)) AS t
  FROM samples
), x AS (
  SELECT l.metric, l.sk, any_value(l.lm) AS lm, g.t, count(*) AS n,
         arg_min(l.value, l.ts) AS fv, min(l.ts) AS fts, arg_max(l.value, l.ts) AS lv, max(l.ts) AS lts,
         sum(CASE WHEN l.pts > g.t - INTERVAL 300 SECOND AND l.value < l.pv THEN l.pv ELSE 0 END) AS resets
  FROM l JOIN g ON l.ts > g.t - INTERVAL 300 SECOND AND l.ts <= g.t
  GROUP BY l.metric, l.sk, g.t
  HAVING count(*) >= 2
), y AS (
  SELECT *, lv - fv + resets AS delta,
         (epoch_us(lts) - epoch_us(fts)) / 1e6 AS span,
         (epoch_us(fts) - epoch_us(t)) / 1e6 + 300 AS head0,
         (epoch_us(t) - epoch_us(lts)) / 1e6 AS tail0
  FROM x
), z AS (
  SELECT *, span / (n - 1) AS gap FROM y
), e AS (
  SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail
  FROM z
), f AS (
  SELECT *, CASE WHEN delta > 0 AND fv >= 0 THEN least(head1, span * fv / delta) ELSE head1 END AS head
  FROM e
)
SELECT metric, lm AS labels, t AS eval_ts, delta * (span + head + tail) / span AS increase
FROM f
