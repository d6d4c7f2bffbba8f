-- Each 15-minute tick paired with the scheduled sales open around it.
SELECT t.tick, s.game_id, s.open_at
FROM generate_series(TIMESTAMP '2026-03-21 00:00:00', TIMESTAMP '2026-10-10 23:45:00',
                     INTERVAL 15 MINUTE) AS t(tick)
JOIN ticket_open_schedule s
  ON s.status = 'scheduled' AND s.open_at IS NOT NULL
 AND t.tick BETWEEN s.open_at - INTERVAL 15 MINUTE AND s.open_at + INTERVAL 60 MINUTE
