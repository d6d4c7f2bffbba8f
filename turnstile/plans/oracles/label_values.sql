-- Distinct non-empty application labels of the request counters.
SELECT DISTINCT CAST(json(labels) AS MAP(VARCHAR, VARCHAR))['application'] AS application
FROM samples
WHERE metric = 'http_server_requests_seconds_count'
  AND CAST(json(labels) AS MAP(VARCHAR, VARCHAR))['application'] <> ''
