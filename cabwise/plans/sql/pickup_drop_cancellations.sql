SELECT pickup_loc, drop_loc, count(*) AS frequency
FROM trips WHERE status = '5' AND cancelled_by = 'driver'
GROUP BY pickup_loc, drop_loc
