WITH base AS (
    SELECT DISTINCT order_id, driver_id, status, cancelled_by, pickup_loc, drop_loc,
           pickup_time, start_time, drop_time, travel_distance
    FROM bookings
), updates AS (
    SELECT DISTINCT * FROM booking_updates
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM updates
), last_status AS (
    SELECT order_id, arg_max(status, (updated_at, update_id)) AS v FROM updates WHERE status IS NOT NULL GROUP BY order_id
), last_party AS (
    SELECT order_id, arg_max(cancelled_by, (updated_at, update_id)) AS v FROM updates WHERE cancelled_by IS NOT NULL GROUP BY order_id
), last_drop AS (
    SELECT order_id, arg_max(drop_time, (updated_at, update_id)) AS v FROM updates WHERE drop_time IS NOT NULL GROUP BY order_id
), last_distance AS (
    SELECT order_id, arg_max(travel_distance, (updated_at, update_id)) AS v FROM updates WHERE travel_distance IS NOT NULL GROUP BY order_id
), merged AS (
    SELECT base.order_id, base.driver_id,
           coalesce(last_status.v, base.status) AS status,
           coalesce(last_party.v, base.cancelled_by) AS cancelled_by,
           base.pickup_loc, base.drop_loc, base.pickup_time, base.start_time,
           coalesce(last_drop.v, base.drop_time) AS drop_time,
           coalesce(last_distance.v, base.travel_distance) AS travel_distance,
           ranked.update_id AS last_update_id
    FROM base
    LEFT JOIN last_status ON base.order_id = last_status.order_id
    LEFT JOIN last_party ON base.order_id = last_party.order_id
    LEFT JOIN last_drop ON base.order_id = last_drop.order_id
    LEFT JOIN last_distance ON base.order_id = last_distance.order_id
    LEFT JOIN ranked ON base.order_id = ranked.order_id AND ranked.rn = 1
)
SELECT * FROM merged
