SELECT pickup_loc, CAST(sum(duration_seconds) AS DOUBLE) / count(*) / 86400.0 AS avg_time
FROM trips WHERE status = '4' AND drop_loc = 'Airport'
GROUP BY pickup_loc
ORDER BY avg_time DESC NULLS LAST, pickup_loc ASC NULLS LAST
LIMIT 10
