-- Peak of each pod state flag over (t - 300 s, t] and (t - 600 s, t].
WITH p AS (
  SELECT metric,
         map_from_entries(list_sort(list_filter(map_entries(CAST(json(labels) AS MAP(VARCHAR, VARCHAR))),
                                                lambda e: e.value <> ''))) AS lm,
         ts, value
  FROM samples
  WHERE metric IN ('kube_pod_container_status_waiting_reason', 'kube_pod_status_phase')
    AND value IS NOT NULL AND NOT isnan(value)
), g AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)),
                                INTERVAL 1 MINUTE)) AS t
  FROM samples
)
SELECT p.metric, any_value(p.lm) AS labels, g.t AS eval_ts,
       max(CASE WHEN p.ts > g.t - INTERVAL 300 SECOND THEN p.value END) AS max_5m,
       max(p.value) AS max_10m
FROM p JOIN g ON p.ts > g.t - INTERVAL 600 SECOND AND p.ts <= g.t
GROUP BY p.metric, CAST(p.lm AS VARCHAR), g.t
