SELECT weekday, count(*) AS total_pickups
FROM trips WHERE drop_loc = 'Airport'
GROUP BY weekday
ORDER BY total_pickups DESC, weekday ASC NULLS LAST
