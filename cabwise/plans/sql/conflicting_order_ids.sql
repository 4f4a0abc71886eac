WITH per_row AS (
    SELECT order_id, count(*) AS copies FROM bookings
    GROUP BY order_id, driver_id, status, cancelled_by, pickup_loc, drop_loc, pickup_time, start_time, drop_time, travel_distance
)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM per_row GROUP BY order_id HAVING count(*) >= 2
