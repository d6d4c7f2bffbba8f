-- Inventory that survives removing cancelled games: every row whose game is not cancelled,
-- rows of unknown games included.
SELECT game_seat_id, game_id, seat_id, status, price, updated_at
FROM game_seats x
WHERE NOT EXISTS (SELECT 1 FROM games g WHERE g.status = 'CANCELED' AND g.game_id = x.game_id)
