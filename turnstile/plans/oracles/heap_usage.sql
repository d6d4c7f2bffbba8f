-- Used and maximum heap bytes per application and minute: as-of values (latest sample in
-- (t - 300 s, t], no row when it is null or NaN) of the heap-area series, summed by
-- application; an application appears where either measure has a series.
WITH p AS (
  SELECT metric,
         map_from_entries(list_sort(list_filter(map_entries(CAST(json(labels) AS MAP(VARCHAR, VARCHAR))),
                                                lambda e: e.value <> ''))) AS lm,
         ts, value
  FROM samples
  WHERE metric IN ('jvm_memory_used_bytes', 'jvm_memory_max_bytes')
), g AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)),
                                INTERVAL 1 MINUTE)) AS t
  FROM samples
), j AS (
  SELECT p.metric, CAST(p.lm AS VARCHAR) AS sk, any_value(p.lm) AS lm, g.t,
         arg_max_null(p.value, p.ts) AS v
  FROM p JOIN g ON p.ts > g.t - INTERVAL 300 SECOND AND p.ts <= g.t
  GROUP BY p.metric, sk, g.t
), v AS (
  SELECT metric, coalesce(map_extract(lm, 'application')[1], '') AS application, t, v
  FROM j
  WHERE v IS NOT NULL AND NOT isnan(v) AND coalesce(map_extract(lm, 'area')[1], '') = 'heap'
)
SELECT t AS eval_ts, application,
       sum(v) FILTER (WHERE metric = 'jvm_memory_used_bytes') AS used_bytes,
       sum(v) FILTER (WHERE metric = 'jvm_memory_max_bytes') AS max_bytes
FROM v GROUP BY t, application
