-- Raw cloud readings rolled into 60-second Average or Sum series; repeated readings once.
WITH d AS (
  SELECT DISTINCT service, region, metric, dimensions, ts, value
  FROM cloud_points WHERE value IS NOT NULL
), named AS (
  SELECT *,
         metric IN ('NetworkBytesIn', 'NumberOfMessagesReceived', 'NumberOfMessagesDeleted',
                    'AllowedRequests', 'BlockedRequests', 'CountedRequests',
                    'HTTPCode_Target_5XX_Count', 'RequestCount', 'Requests', 'BytesDownloaded') AS is_sum,
         lower(regexp_replace(regexp_replace(metric, '([a-z0-9])([A-Z])', '\1_\2', 'g'),
                              '[^A-Za-z0-9]', '_', 'g')) AS snake,
         to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start
  FROM d
)
SELECT 'aws_' || service || '_' || snake || CASE WHEN is_sum THEN '_sum' ELSE '_average' END AS name,
       map_concat(map_from_entries(list_transform(map_entries(CAST(json(dimensions) AS MAP(VARCHAR, VARCHAR))),
                                                  lambda e: {'key': 'dimension_' || e.key, 'value': e.value})),
                  MAP {'region': region}) AS labels,
       window_start,
       CASE WHEN any_value(is_sum) THEN sum(value) ELSE avg(value) END AS value
FROM named
GROUP BY service, region, metric, dimensions, snake, is_sum, window_start
