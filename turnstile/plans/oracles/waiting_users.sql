-- Waiting users per pod and minute (as-of values: latest sample in (t - 300 s, t], none when
-- it is null or NaN), with the largest single waiting-room replica value at that minute.
WITH p AS (
  SELECT map_from_entries(list_sort(list_filter(map_entries(CAST(json(labels) AS MAP(VARCHAR, VARCHAR))),
                                                lambda e: e.value <> ''))) AS lm,
         ts, value
  FROM samples
  WHERE metric = 'waiting_queue_active_users'
), g AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)),
                                INTERVAL 1 MINUTE)) AS t
  FROM samples
), j AS (
  SELECT CAST(p.lm AS VARCHAR) AS sk, any_value(p.lm) AS lm, g.t, arg_max_null(p.value, p.ts) AS v
  FROM p JOIN g ON p.ts > g.t - INTERVAL 300 SECOND AND p.ts <= g.t
  GROUP BY sk, g.t
), v AS (
  SELECT coalesce(map_extract(lm, 'pod')[1], '') AS pod,
         coalesce(map_extract(lm, 'application')[1], '') AS application, t, v
  FROM j WHERE v IS NOT NULL AND NOT isnan(v)
), peak AS (
  SELECT t, max(v) AS max_users FROM v WHERE application = 'waiting-room-service' GROUP BY t
)
SELECT v.t AS eval_ts, v.pod, sum(v.v) AS users, any_value(peak.max_users) AS max_users
FROM v LEFT JOIN peak ON peak.t = v.t
GROUP BY v.t, v.pod
