SELECT pickup_hour, count(*) AS requests,
       count(*) FILTER (WHERE status = '4') AS completed,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver') AS driver_cancellations
FROM trips WHERE drop_loc = 'Airport'
GROUP BY pickup_hour
