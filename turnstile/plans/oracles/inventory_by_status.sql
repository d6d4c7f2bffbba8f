-- Inventory count and value per game and stored status.
SELECT game_id, status, count(*) AS seat_count, sum(price) AS total_price
FROM game_seats GROUP BY game_id, status
