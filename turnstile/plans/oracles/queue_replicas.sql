-- Workers per queue and minute: ceil(backlog / 5), the backlog being the as-of value of the
-- visible-message series (latest sample in (t - 300 s, t] that is neither null nor NaN).
-- Brute force: a range join of samples and grid.
WITH p AS (
  SELECT map_from_entries(list_sort(list_filter(map_entries(CAST(json(labels) AS MAP(VARCHAR, VARCHAR))),
                                                lambda e: e.value <> ''))) AS lm,
         ts, value
  FROM samples
  WHERE metric = 'aws_sqs_approximate_number_of_messages_visible_average'
    AND value IS NOT NULL AND NOT isnan(value)
), g AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)),
                                INTERVAL 1 MINUTE)) AS t
  FROM samples
), j AS (
  SELECT CAST(p.lm AS VARCHAR) AS sk, any_value(p.lm) AS lm, g.t, arg_max_null(p.value, p.ts) AS v
  FROM p JOIN g ON p.ts > g.t - INTERVAL 300 SECOND AND p.ts <= g.t
  GROUP BY sk, g.t
)
SELECT coalesce(map_extract(lm, 'dimension_QueueName')[1], '') AS queue, t AS eval_ts,
       CAST(ceil(sum(v) / 5) AS BIGINT) AS replicas
FROM j
GROUP BY 1, 2
