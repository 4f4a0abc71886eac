WITH cancellers AS (
    SELECT DISTINCT driver_id FROM trips
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver' AND driver_id IS NOT NULL
), c AS (
    SELECT * FROM trips WHERE driver_id IN (SELECT driver_id FROM cancellers) AND cancelled_by IS NULL
), n AS (
    SELECT * FROM trips
    WHERE (driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM cancellers)) AND cancelled_by IS NULL
)
SELECT order_id, pickup_date, driver_id FROM c
