-- Statistics for which a reading came more than 300 s after the end of their minute.
WITH d AS (
    SELECT service, region, metric, dimensions, ts, value, min(received_at) AS received_at,
           to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start
    FROM cloud_points WHERE value IS NOT NULL GROUP BY ALL
), timed AS (
    SELECT *, coalesce(received_at > window_start + INTERVAL 360 SECOND, false) AS late,
           metric IN ('NetworkBytesIn', 'NumberOfMessagesReceived', 'NumberOfMessagesDeleted', 'AllowedRequests',
                      'BlockedRequests', 'CountedRequests', 'HTTPCode_Target_5XX_Count', 'RequestCount', 'Requests',
                      'BytesDownloaded') AS is_sum,
           lower(regexp_replace(regexp_replace(metric, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]', '_', 'g')) AS snake
    FROM d
)
SELECT 'aws_' || service || '_' || snake || CASE WHEN is_sum THEN '_sum' ELSE '_average' END AS name,
       map_concat(map_from_entries(list_transform(map_entries(CAST(json(dimensions) AS MAP(VARCHAR, VARCHAR))),
                                                  lambda e: {'key': 'dimension_' || e.key, 'value': e.value})),
                  MAP {'region': region}) AS labels,
       window_start,
       CASE WHEN is_sum THEN sum(value) FILTER (NOT late) ELSE avg(value) FILTER (NOT late) END AS published,
       CASE WHEN is_sum THEN sum(value) ELSE avg(value) END AS corrected,
       count(*) FILTER (late) AS late_readings
FROM timed
GROUP BY service, region, metric, dimensions, snake, is_sum, window_start
HAVING count(*) FILTER (late) > 0
