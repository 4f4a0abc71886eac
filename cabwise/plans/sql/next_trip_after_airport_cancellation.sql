WITH done AS (
    SELECT driver_id, pickup_time, bool_or(coalesce(drop_loc = 'Airport', false)) AS to_airport
    FROM trips WHERE status = '4' GROUP BY driver_id, pickup_time
), cancelled AS (
    SELECT order_id, driver_id, pickup_time,
           (SELECT min(d.pickup_time) FROM done d
            WHERE d.driver_id = t.driver_id AND d.pickup_time > t.pickup_time) AS next_pickup_time
    FROM trips t
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver'
      AND driver_id IS NOT NULL AND pickup_time IS NOT NULL
)
SELECT c.order_id, c.driver_id, c.pickup_time, c.next_pickup_time,
       CAST(epoch(c.next_pickup_time) - epoch(c.pickup_time) AS BIGINT) AS gap_seconds, d.to_airport AS next_to_airport
FROM cancelled c LEFT JOIN done d ON d.driver_id = c.driver_id AND d.pickup_time = c.next_pickup_time
