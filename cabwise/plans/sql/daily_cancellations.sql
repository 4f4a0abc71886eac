SELECT pickup_date, count(*) AS requests,
       count(*) FILTER (WHERE status = '5') AS cancellations,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver') AS driver_cancellations,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver' AND drop_loc = 'Airport') AS airport_driver_cancellations
FROM trips
GROUP BY pickup_date
