-- Per order in the correction feed: each field's latest set value and the latest message.
WITH updates AS (
    SELECT DISTINCT * FROM booking_updates
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM updates
)
SELECT r.order_id,
       (SELECT arg_max(u.status, (u.updated_at, u.update_id)) FROM updates u WHERE u.order_id = r.order_id AND u.status IS NOT NULL) AS status,
       (SELECT arg_max(u.cancelled_by, (u.updated_at, u.update_id)) FROM updates u WHERE u.order_id = r.order_id AND u.cancelled_by IS NOT NULL) AS cancelled_by,
       (SELECT arg_max(u.drop_time, (u.updated_at, u.update_id)) FROM updates u WHERE u.order_id = r.order_id AND u.drop_time IS NOT NULL) AS drop_time,
       (SELECT arg_max(u.travel_distance, (u.updated_at, u.update_id)) FROM updates u WHERE u.order_id = r.order_id AND u.travel_distance IS NOT NULL) AS travel_distance,
       r.update_id AS last_update_id,
       r.updated_at AS last_updated_at,
       (SELECT count(*) FROM updates u WHERE u.order_id = r.order_id) AS n_updates
FROM ranked r WHERE r.rn = 1
