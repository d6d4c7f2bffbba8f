-- One row per series: distinct sample times, range, last usable value and peak.
WITH p AS (
  SELECT metric,
         map_from_entries(list_sort(list_filter(map_entries(CAST(json(labels) AS MAP(VARCHAR, VARCHAR))),
                                                lambda e: e.value <> ''))) AS lm,
         ts, value, value IS NOT NULL AND NOT isnan(value) AS ok
  FROM samples
)
SELECT metric, any_value(lm) AS labels, count(DISTINCT ts) AS n_samples,
       min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(value, ts) FILTER (WHERE ok) AS last_value,
       max(value) FILTER (WHERE ok) AS max_value
FROM p GROUP BY metric, CAST(lm AS VARCHAR)
