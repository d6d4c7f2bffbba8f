-- Locks older than five minutes at the latest change of the inventory.
SELECT game_seat_id, game_id, seat_id, updated_at AS locked_at,
       CASE WHEN EXISTS (SELECT 1 FROM ticket_orders o WHERE o.game_id = l.game_id AND o.seat_id = l.seat_id
                         AND coalesce(o.status, '') NOT IN ('CANCELED', 'REFUNDED'))
              OR EXISTS (SELECT 1 FROM game_seats g WHERE g.game_id = l.game_id AND g.seat_id = l.seat_id
                         AND g.status = 'SOLD')
            THEN 'SOLD' ELSE 'AVAILABLE' END AS new_status
FROM game_seats l
WHERE status = 'LOCKED' AND updated_at + INTERVAL 300 SECOND < (SELECT max(updated_at) FROM game_seats)
