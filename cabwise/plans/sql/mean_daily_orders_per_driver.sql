WITH cancellers AS (
    SELECT DISTINCT driver_id FROM trips
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver' AND driver_id IS NOT NULL
), c AS (
    SELECT * FROM trips WHERE driver_id IN (SELECT driver_id FROM cancellers)
    UNION ALL
    SELECT * FROM trips
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver' AND driver_id IS NULL
), n AS (
    SELECT * FROM trips WHERE driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM cancellers)
), sc AS (
    SELECT pickup_date,
           count(*) / (count(DISTINCT driver_id) + max(CASE WHEN driver_id IS NULL THEN 1 ELSE 0 END)) AS value
    FROM c GROUP BY pickup_date
), sn AS (
    SELECT pickup_date,
           count(*) / (count(DISTINCT driver_id) + max(CASE WHEN driver_id IS NULL THEN 1 ELSE 0 END)) AS value
    FROM n GROUP BY pickup_date
)
SELECT 'cancellers' AS variable, avg(value) AS mean_value FROM sc
UNION ALL
SELECT 'non_cancellers', avg(value) FROM sn
