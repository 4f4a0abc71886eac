-- The example analyst query: routes driven at least three times, with their median duration in minutes.
SELECT pickup_loc, drop_loc, count(*) AS trips, median(duration_seconds) / 60 AS median_minutes
FROM trips
WHERE duration_seconds > 0
GROUP BY ALL
HAVING trips >= 3
