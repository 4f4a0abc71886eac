SELECT 'raw' AS stage, count(*) AS n_rows, 10 AS n_columns FROM bookings
UNION ALL
SELECT 'clean', count(*), 14 FROM trips
