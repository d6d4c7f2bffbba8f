-- Required replicas per weighted service at every 15-minute Seoul tick of the season.
WITH ticks AS (
  SELECT t AS tick
  FROM generate_series(TIMESTAMP '2026-03-21 00:00:00', TIMESTAMP '2026-10-10 23:45:00',
                       INTERVAL 15 MINUTE) AS g(t)
), weights(service, weight) AS (
  VALUES ('ticket-service', 4), ('seat-lock-service', 4), ('waiting-room-service', 6),
         ('auth-service', 4), ('order-service', 3)
), active AS (
  SELECT t.tick, s.game_id
  FROM ticks t
  JOIN ticket_open_schedule s
    ON s.status = 'scheduled' AND s.open_at IS NOT NULL
   AND t.tick BETWEEN s.open_at - INTERVAL 15 MINUTE AND s.open_at + INTERVAL 60 MINUTE
), demand AS (
  SELECT a.tick, w.service,
         max((w.weight * coalesce(st.capacity, 24000)::BIGINT
              * CASE WHEN dayofweek(g.game_start_time) IN (0, 6) THEN 13 ELSE 10 END
              + 239999) // 240000) AS d
  FROM active a
  JOIN games g ON g.game_id = a.game_id
  JOIN stadiums st ON st.stadium_id = g.stadium_id
  CROSS JOIN weights w
  GROUP BY 1, 2
)
SELECT w.service, t.tick, coalesce(d.d, 0)::BIGINT AS forecast
FROM ticks t CROSS JOIN weights w
LEFT JOIN demand d ON d.tick = t.tick AND d.service = w.service
