SELECT pickup_loc, count(*) AS requests,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver') AS driver_cancellations,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver') / count(*) AS cancel_share
FROM trips WHERE drop_loc = 'Airport'
GROUP BY pickup_loc
