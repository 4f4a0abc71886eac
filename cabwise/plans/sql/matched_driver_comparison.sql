WITH drivers AS (
    SELECT driver_id, count(DISTINCT pickup_date) AS active_days, count(*) AS orders,
           count(*) FILTER (WHERE cancelled_by IS NULL) AS fulfilled,
           count(*) FILTER (WHERE drop_loc = 'Airport') AS airport_requests,
           count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver' AND drop_loc = 'Airport') > 0 AS is_canceller
    FROM trips WHERE driver_id IS NOT NULL
    GROUP BY driver_id HAVING count(DISTINCT pickup_date) > 0
), measured AS (
    SELECT driver_id, active_days, is_canceller, airport_requests, unnest([
        {'measure': 'orders_per_day', 'value': orders / active_days},
        {'measure': 'fulfilled_per_day', 'value': fulfilled / active_days},
        {'measure': 'airport_requests', 'value': CAST(airport_requests AS DOUBLE)}], recursive := true)
    FROM drivers
), pairs AS (
    SELECT c.driver_id, c.measure, c.value, o.value AS other,
           rank() OVER (PARTITION BY c.driver_id, c.measure ORDER BY abs(c.airport_requests - o.airport_requests)) AS place
    FROM measured c JOIN measured o USING (active_days, measure)
    WHERE c.is_canceller AND NOT o.is_canceller
), matches AS (
    SELECT driver_id, measure, any_value(value) AS value, avg(other) AS other FROM pairs WHERE place = 1 GROUP BY driver_id, measure
)
SELECT m.measure, (SELECT count(*) FROM drivers WHERE is_canceller) AS cancellers,
       count(matches.driver_id) AS matched, avg(matches.value) AS canceller_mean, avg(matches.other) AS match_mean
FROM (VALUES ('orders_per_day'), ('fulfilled_per_day'), ('airport_requests')) m(measure)
LEFT JOIN matches ON matches.measure = m.measure
GROUP BY m.measure
