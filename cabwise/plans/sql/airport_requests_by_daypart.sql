SELECT part_of_day, count(*) AS frequency
FROM trips WHERE drop_loc = 'Airport'
GROUP BY part_of_day
ORDER BY frequency DESC, part_of_day ASC NULLS LAST
LIMIT 10
