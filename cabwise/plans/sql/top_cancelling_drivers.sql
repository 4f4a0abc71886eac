WITH counts AS (
    SELECT driver_id, count(*) AS airport_driver_cancellations FROM trips
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver' AND driver_id IS NOT NULL
    GROUP BY driver_id
)
SELECT CAST(row_number() OVER (ORDER BY airport_driver_cancellations DESC, driver_id) AS INTEGER) AS rank,
       driver_id, airport_driver_cancellations
FROM counts
ORDER BY airport_driver_cancellations DESC, driver_id
LIMIT 10
