SELECT part_of_day, CAST(sum(duration_seconds) AS DOUBLE) / count(*) / 86400.0 AS avg_time
FROM trips WHERE status = '4' AND drop_loc = 'Airport'
GROUP BY part_of_day
ORDER BY avg_time DESC NULLS LAST, part_of_day ASC NULLS LAST
LIMIT 10
