SELECT weekday, part_of_day, count(*) AS cancelled_pickups
FROM trips WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver'
GROUP BY weekday, part_of_day
ORDER BY cancelled_pickups DESC, weekday ASC NULLS LAST, part_of_day ASC NULLS LAST
