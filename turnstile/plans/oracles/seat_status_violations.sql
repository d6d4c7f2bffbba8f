-- Inventory rows with a status outside the allowed set.
SELECT game_seat_id, status FROM game_seats
WHERE status IS NOT NULL AND status NOT IN ('AVAILABLE', 'SOLD', 'BLOCKED', 'LOCKED')
