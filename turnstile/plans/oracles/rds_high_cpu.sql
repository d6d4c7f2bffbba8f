-- Database CPU above 80 held five minutes. The condition holds at a minute where the as-of
-- value (latest sample in (t - 300 s, t], none when it is null or NaN) exceeds 80; a run is a
-- stretch of consecutive minutes where it holds, and a row fires once its run has lasted 300 s.
WITH p AS (
  SELECT map_from_entries(list_sort(list_filter(map_entries(CAST(json(labels) AS MAP(VARCHAR, VARCHAR))),
                                                lambda e: e.value <> ''))) AS lm,
         ts, value
  FROM samples
  WHERE metric = 'aws_rds_cpuutilization_average'
), g AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)),
                                INTERVAL 1 MINUTE)) AS t
  FROM samples
), j AS (
  SELECT CAST(p.lm AS VARCHAR) AS sk, any_value(p.lm) AS lm, g.t, arg_max_null(p.value, p.ts) AS v
  FROM p JOIN g ON p.ts > g.t - INTERVAL 300 SECOND AND p.ts <= g.t
  GROUP BY sk, g.t
), c AS (
  SELECT sk, lm, t, v,
         epoch(t) / 60 - row_number() OVER (PARTITION BY sk ORDER BY t) AS island
  FROM j WHERE v IS NOT NULL AND NOT isnan(v) AND v > 80
), r AS (
  SELECT *, min(t) OVER (PARTITION BY sk, island) AS run_start FROM c
)
SELECT lm AS labels, t AS eval_ts, v AS value,
       CASE WHEN epoch(t) - epoch(run_start) >= 300 THEN 'firing' ELSE 'pending' END AS state
FROM r
