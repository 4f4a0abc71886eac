SELECT weekday AS category, part_of_day AS series, count(*) AS value
FROM trips WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver'
GROUP BY weekday, part_of_day
