SELECT pickup_loc, count(*) AS frequency
FROM trips WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver'
GROUP BY pickup_loc
ORDER BY frequency DESC, pickup_loc ASC NULLS LAST
LIMIT 10
