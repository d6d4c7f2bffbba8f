-- Replica demand per game and weighted service (exact integer ceiling).
WITH weights(service, weight) AS (
  VALUES ('ticket-service', 4), ('seat-lock-service', 4), ('waiting-room-service', 6),
         ('auth-service', 4), ('order-service', 3))
SELECT g.game_id, w.service,
       ((w.weight * coalesce(st.capacity, 24000)::BIGINT
         * CASE WHEN dayofweek(g.game_start_time) IN (0, 6) THEN 13 ELSE 10 END
         + 239999) // 240000)::BIGINT AS demand
FROM games g JOIN stadiums st ON st.stadium_id = g.stadium_id CROSS JOIN weights w
