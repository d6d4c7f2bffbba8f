-- Incidents as runs of polls: a key's polls are numbered among all readable polls of the cluster,
-- and numbers that follow each other belong together.
WITH readable AS (
    SELECT cluster, poll_ts, CAST(body AS JSON) AS body FROM alert_polls
    WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
), numbered AS (
    SELECT cluster, poll_ts, row_number() OVER (PARTITION BY cluster ORDER BY poll_ts) AS n,
           lead(poll_ts) OVER (PARTITION BY cluster ORDER BY poll_ts) AS following
    FROM (SELECT DISTINCT cluster, poll_ts FROM readable)
), alerts AS (
    SELECT cluster, poll_ts, unnest(from_json(body, '["JSON"]')) AS a FROM readable
), fields AS (
    SELECT cluster, poll_ts, a->>'$.status.state' AS state, a->>'$.labels.severity' AS severity,
           a->>'$.labels.alertname' AS alertname, coalesce(a->>'$.fingerprint', '') AS fingerprint,
           coalesce(a->>'$.startsAt', '') AS starts_at, coalesce(a->>'$.labels.job_name', a->>'$.labels.job', '') AS job
    FROM alerts
), seen AS (
    SELECT cluster, poll_ts, bool_or(severity = 'critical') AS critical,
           coalesce(alertname, 'Unknown') || CASE WHEN fingerprint <> '' THEN ':' || fingerprint
                                                  WHEN starts_at <> '' THEN ':' || starts_at ELSE '' END AS cache_key
    FROM fields
    WHERE state = 'active' AND severity IN ('warning', 'critical') AND coalesce(alertname, '') NOT IN
          ('Watchdog', 'InfoInhibitor', 'KubeSchedulerDown', 'KubeControllerManagerDown', 'KubeHpaMaxedOut',
           'KubeletTooManyPods', 'TargetDown')
      AND NOT (coalesce(alertname, '') = 'KubeJobFailed' AND starts_with(job, 'holmes-alert-analyzer'))
    GROUP BY ALL
), runs AS (
    SELECT s.*, n, following, n - row_number() OVER (PARTITION BY s.cluster, cache_key ORDER BY n) AS run
    FROM seen s JOIN numbered p ON s.cluster IS NOT DISTINCT FROM p.cluster AND s.poll_ts = p.poll_ts
)
SELECT cluster, cache_key, min(poll_ts) AS opened_at, max(poll_ts) AS last_seen_at,
       arg_max(struct_pack(t := following), n).t AS closed_at, count(*) AS polls,
       CASE WHEN bool_or(critical) THEN 'critical' ELSE 'warning' END AS severity
FROM runs GROUP BY cluster, cache_key, run
