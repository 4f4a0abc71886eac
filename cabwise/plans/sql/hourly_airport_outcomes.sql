SELECT date_trunc('hour', pickup_time) AS window_start,
       date_trunc('hour', pickup_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests,
       count(*) FILTER (WHERE status = '4') AS completed,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver') AS driver_cancellations
FROM trips WHERE drop_loc = 'Airport' AND pickup_time IS NOT NULL
GROUP BY date_trunc('hour', pickup_time)
