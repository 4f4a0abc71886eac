SELECT weekday, count(*) AS cancelled_pickups
FROM trips WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver'
GROUP BY weekday
ORDER BY cancelled_pickups DESC, weekday ASC NULLS LAST
LIMIT 10
