-- Cells breaking NOT NULL, length (characters) or precision rules.
SELECT 'stadiums' AS table_name, stadium_id AS row_id, 'stadium_id' AS column_name, 'not_null' AS rule FROM stadiums WHERE stadium_id IS NULL
UNION ALL
SELECT 'stadiums', stadium_id, 'name', 'length' FROM stadiums WHERE name IS NOT NULL AND length(name) > 255
UNION ALL
SELECT 'stadiums', stadium_id, 'location', 'length' FROM stadiums WHERE location IS NOT NULL AND length(location) > 255
UNION ALL
SELECT 'seat_sections' AS table_name, section_id AS row_id, 'section_id' AS column_name, 'not_null' AS rule FROM seat_sections WHERE section_id IS NULL
UNION ALL
SELECT 'seat_sections', section_id, 'section_name', 'length' FROM seat_sections WHERE section_name IS NOT NULL AND length(section_name) > 255
UNION ALL
SELECT 'seats' AS table_name, seat_id AS row_id, 'seat_id' AS column_name, 'not_null' AS rule FROM seats WHERE seat_id IS NULL
UNION ALL
SELECT 'seats', seat_id, 'seat_row', 'length' FROM seats WHERE seat_row IS NOT NULL AND length(seat_row) > 255
UNION ALL
SELECT 'seats', seat_id, 'seat_number', 'length' FROM seats WHERE seat_number IS NOT NULL AND length(seat_number) > 255
UNION ALL
SELECT 'games' AS table_name, game_id AS row_id, 'game_id' AS column_name, 'not_null' AS rule FROM games WHERE game_id IS NULL
UNION ALL
SELECT 'games', game_id, 'home_team_name', 'length' FROM games WHERE home_team_name IS NOT NULL AND length(home_team_name) > 255
UNION ALL
SELECT 'games', game_id, 'away_team_name', 'length' FROM games WHERE away_team_name IS NOT NULL AND length(away_team_name) > 255
UNION ALL
SELECT 'games', game_id, 'status', 'length' FROM games WHERE status IS NOT NULL AND length(status) > 30
UNION ALL
SELECT 'game_seats' AS table_name, game_seat_id AS row_id, 'game_seat_id' AS column_name, 'not_null' AS rule FROM game_seats WHERE game_seat_id IS NULL
UNION ALL
SELECT 'game_seats', game_seat_id, 'status', 'length' FROM game_seats WHERE status IS NOT NULL AND length(status) > 30
UNION ALL
SELECT 'ticket_orders' AS table_name, order_id AS row_id, 'order_id' AS column_name, 'not_null' AS rule FROM ticket_orders WHERE order_id IS NULL
UNION ALL
SELECT 'ticket_orders' AS table_name, order_id AS row_id, 'user_id' AS column_name, 'not_null' AS rule FROM ticket_orders WHERE user_id IS NULL
UNION ALL
SELECT 'ticket_orders' AS table_name, order_id AS row_id, 'game_id' AS column_name, 'not_null' AS rule FROM ticket_orders WHERE game_id IS NULL
UNION ALL
SELECT 'ticket_orders' AS table_name, order_id AS row_id, 'seat_id' AS column_name, 'not_null' AS rule FROM ticket_orders WHERE seat_id IS NULL
UNION ALL
SELECT 'ticket_orders' AS table_name, order_id AS row_id, 'status' AS column_name, 'not_null' AS rule FROM ticket_orders WHERE status IS NULL
UNION ALL
SELECT 'ticket_orders' AS table_name, order_id AS row_id, 'total_price' AS column_name, 'not_null' AS rule FROM ticket_orders WHERE total_price IS NULL
UNION ALL
SELECT 'ticket_orders', order_id, 'status', 'length' FROM ticket_orders WHERE status IS NOT NULL AND length(status) > 30
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS row_id, 'order_item_id' AS column_name, 'not_null' AS rule FROM order_items WHERE order_item_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS row_id, 'menu_id' AS column_name, 'not_null' AS rule FROM order_items WHERE menu_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS row_id, 'quantity' AS column_name, 'not_null' AS rule FROM order_items WHERE quantity IS NULL
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS row_id, 'price' AS column_name, 'not_null' AS rule FROM order_items WHERE price IS NULL
UNION ALL
SELECT 'order_items', order_item_id, 'menu_name', 'length' FROM order_items WHERE menu_name IS NOT NULL AND length(menu_name) > 100
UNION ALL
SELECT 'game_seats', game_seat_id, 'price', 'precision' FROM game_seats WHERE price IS NOT NULL AND TRY_CAST(price AS DECIMAL(12, 2)) IS NULL
