-- Seat count per venue.
SELECT stadium_id, count(*) AS seat_count FROM seats GROUP BY stadium_id
