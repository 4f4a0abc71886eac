SELECT driver_id,
       count(*) AS orders,
       count(*) FILTER (WHERE status = '4') AS completed,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver') AS driver_cancellations,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver' AND drop_loc = 'Airport') AS airport_driver_cancellations,
       count(DISTINCT pickup_date) AS active_days,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver' AND drop_loc = 'Airport') > 0 AS is_canceller
FROM trips WHERE driver_id IS NOT NULL
GROUP BY driver_id
