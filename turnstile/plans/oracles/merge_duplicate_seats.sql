-- Inventory over merged seats: the first row of each game and place in order of preference.
WITH places AS (
    SELECT seat_id, CASE WHEN section_id IS NULL THEN seat_id ELSE
           min(seat_id) OVER (PARTITION BY section_id, lower(trim(seat_row)), lower(trim(seat_number))) END AS kept_id
    FROM seats
), moved AS (
    SELECT g.* REPLACE (coalesce(kept_id, g.seat_id) AS seat_id) FROM game_seats g LEFT JOIN places USING (seat_id)
)
SELECT *, count(*) OVER (PARTITION BY game_id, seat_id) AS merged FROM moved
QUALIFY row_number() OVER (PARTITION BY game_id, seat_id
                           ORDER BY (status IS NOT DISTINCT FROM 'SOLD') DESC, updated_at DESC NULLS LAST, game_seat_id DESC) = 1
