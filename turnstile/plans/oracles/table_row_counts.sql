-- Row count of every ticketing table.
SELECT 'stadiums' AS table_name, count(*) AS row_count FROM stadiums
UNION ALL SELECT 'seat_sections', count(*) FROM seat_sections
UNION ALL SELECT 'seats', count(*) FROM seats
UNION ALL SELECT 'games', count(*) FROM games
UNION ALL SELECT 'ticket_open_schedule', count(*) FROM ticket_open_schedule
UNION ALL SELECT 'game_seats', count(*) FROM game_seats
UNION ALL SELECT 'ticket_orders', count(*) FROM ticket_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
