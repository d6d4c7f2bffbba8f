-- Natural key values occurring more than once; keys with a NULL part never collide.
SELECT 'seats' AS table_name, concat_ws('|', section_id, seat_row, seat_number) AS key_value,
       count(*) AS occurrences
FROM seats WHERE section_id IS NOT NULL AND seat_row IS NOT NULL AND seat_number IS NOT NULL
GROUP BY section_id, seat_row, seat_number HAVING count(*) > 1
UNION ALL
SELECT 'game_seats', concat_ws('|', game_id, seat_id), count(*)
FROM game_seats WHERE game_id IS NOT NULL AND seat_id IS NOT NULL
GROUP BY game_id, seat_id HAVING count(*) > 1
UNION ALL
SELECT 'ticket_orders', concat_ws('|', user_id, game_id, seat_id), count(*)
FROM ticket_orders WHERE user_id IS NOT NULL AND game_id IS NOT NULL AND seat_id IS NOT NULL
GROUP BY user_id, game_id, seat_id HAVING count(*) > 1
UNION ALL
SELECT 'ticket_open_schedule', CAST(game_id AS VARCHAR), count(*)
FROM ticket_open_schedule WHERE game_id IS NOT NULL
GROUP BY game_id HAVING count(*) > 1
