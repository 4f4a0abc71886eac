SELECT part_of_day, count(*) AS frequency
FROM trips WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver'
GROUP BY part_of_day
ORDER BY frequency DESC, part_of_day ASC NULLS LAST
LIMIT 10
