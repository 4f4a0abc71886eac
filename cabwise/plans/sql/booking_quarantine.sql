WITH distinct_raw AS (
    SELECT DISTINCT order_id, driver_id, status, cancelled_by, pickup_loc, drop_loc,
           pickup_time, start_time, drop_time, travel_distance
    FROM bookings
)
SELECT *, CASE WHEN status = 5 AND drop_time IS NOT NULL AND drop_time <> 'NULL' THEN 'cancelled_with_drop_time'
               ELSE 'completed_with_canceller' END AS reason
FROM distinct_raw
WHERE coalesce(status = 5 AND drop_time IS NOT NULL AND drop_time <> 'NULL', false)
   OR coalesce(status = 4 AND cancelled_by IS NOT NULL AND cancelled_by <> 'NULL', false)
