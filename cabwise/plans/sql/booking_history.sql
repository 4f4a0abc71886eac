WITH base AS (
    SELECT row_number() OVER () AS base_row, * FROM (
        SELECT DISTINCT order_id, driver_id, status, cancelled_by, pickup_loc, drop_loc,
               pickup_time, start_time, drop_time, travel_distance
        FROM bookings)
), changes AS (
    SELECT base.base_row, base.order_id, u.updated_at, u.update_id, u.status, u.cancelled_by, u.drop_time, u.travel_distance
    FROM base JOIN (SELECT DISTINCT * FROM booking_updates) u ON u.order_id = base.order_id
    UNION ALL
    SELECT base_row, order_id, NULL, NULL, status, cancelled_by, drop_time, travel_distance FROM base
), versions AS (
    SELECT base_row, updated_at, update_id,
           row_number() OVER w - 1 AS version,
           lead(updated_at) OVER w AS valid_to,
           last_value(status IGNORE NULLS) OVER w AS status,
           last_value(cancelled_by IGNORE NULLS) OVER w AS cancelled_by,
           last_value(drop_time IGNORE NULLS) OVER w AS drop_time,
           last_value(travel_distance IGNORE NULLS) OVER w AS travel_distance
    FROM changes
    WINDOW w AS (PARTITION BY base_row ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT base.order_id, CAST(v.version AS INTEGER) AS version, v.updated_at AS valid_from, v.valid_to, v.update_id,
       base.driver_id, v.status, v.cancelled_by, base.pickup_loc, base.drop_loc, base.pickup_time, base.start_time,
       v.drop_time, v.travel_distance
FROM base JOIN versions v USING (base_row)
