-- Sales by venue, section and month, each level summed on its own.
WITH listed AS (
    SELECT * FROM game_seats
    QUALIFY row_number() OVER (PARTITION BY game_id, seat_id ORDER BY updated_at DESC, game_seat_id DESC) = 1
), facts AS (
    SELECT g.stadium_id, s.section_id, CAST(date_trunc('month', game_start_time) AS DATE) AS month,
           CAST(coalesce(l.status = 'SOLD', false) AS INT) AS sold, coalesce(l.price, 0) AS price
    FROM listed l JOIN games g USING (game_id) LEFT JOIN seats s ON s.seat_id = l.seat_id
), levels AS (
    SELECT 'total' AS level, NULL AS stadium_id, NULL AS section_id, NULL AS month, sold, price FROM facts
    UNION ALL SELECT 'stadium', stadium_id, NULL, NULL, sold, price FROM facts
    UNION ALL SELECT 'section', stadium_id, section_id, NULL, sold, price FROM facts
    UNION ALL SELECT 'month', stadium_id, section_id, month, sold, price FROM facts
)
SELECT level, stadium_id, section_id, month, count(*) AS seats, CAST(sum(sold) AS BIGINT) AS sold_seats,
       CAST(sum(sold * price) AS DECIMAL(22, 2)) AS revenue
FROM levels GROUP BY ALL
