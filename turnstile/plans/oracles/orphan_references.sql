-- Non-null foreign keys whose parent row is missing.
SELECT 'games' AS child_table, game_id AS child_id, 'stadium_id' AS fk_column, stadium_id AS missing_value
FROM games c WHERE stadium_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stadiums p WHERE p.stadium_id = c.stadium_id)
UNION ALL
SELECT 'seat_sections', section_id, 'stadium_id', stadium_id
FROM seat_sections c WHERE stadium_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stadiums p WHERE p.stadium_id = c.stadium_id)
UNION ALL
SELECT 'seats', seat_id, 'stadium_id', stadium_id
FROM seats c WHERE stadium_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stadiums p WHERE p.stadium_id = c.stadium_id)
UNION ALL
SELECT 'seats', seat_id, 'section_id', section_id
FROM seats c WHERE section_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seat_sections p WHERE p.section_id = c.section_id)
UNION ALL
SELECT 'game_seats', game_seat_id, 'game_id', game_id
FROM game_seats c WHERE game_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM games p WHERE p.game_id = c.game_id)
UNION ALL
SELECT 'game_seats', game_seat_id, 'seat_id', seat_id
FROM game_seats c WHERE seat_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seats p WHERE p.seat_id = c.seat_id)
UNION ALL
SELECT 'order_items', order_item_id, 'order_id', order_id
FROM order_items c WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ticket_orders p WHERE p.order_id = c.order_id)
