SELECT weekday, count(*) AS fulfilled_pickups
FROM trips WHERE status = '4' AND drop_loc = 'Airport'
GROUP BY weekday
ORDER BY fulfilled_pickups DESC, weekday ASC NULLS LAST
