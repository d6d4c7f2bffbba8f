-- Live threads per application and minute: as-of values (latest sample in (t - 300 s, t],
-- no row when it is null or NaN) summed by application.
WITH p AS (
  SELECT map_from_entries(list_sort(list_filter(map_entries(CAST(json(labels) AS MAP(VARCHAR, VARCHAR))),
                                                lambda e: e.value <> ''))) AS lm,
         ts, value
  FROM samples
  WHERE metric = 'jvm_threads_live_threads'
), g AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)),
                                INTERVAL 1 MINUTE)) AS t
  FROM samples
), j AS (
  SELECT CAST(p.lm AS VARCHAR) AS sk, any_value(p.lm) AS lm, g.t, arg_max_null(p.value, p.ts) AS v
  FROM p JOIN g ON p.ts > g.t - INTERVAL 300 SECOND AND p.ts <= g.t
  GROUP BY sk, g.t
)
SELECT t AS eval_ts, coalesce(map_extract(lm, 'application')[1], '') AS application, sum(v) AS threads
FROM j WHERE v IS NOT NULL AND NOT isnan(v)
GROUP BY 1, 2
