WITH cancellers AS (
    SELECT DISTINCT driver_id FROM trips
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver' AND driver_id IS NOT NULL
), c AS (
    SELECT * FROM trips WHERE driver_id IN (SELECT driver_id FROM cancellers) AND cancelled_by IS NULL
), n AS (
    SELECT * FROM trips
    WHERE (driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM cancellers)) AND cancelled_by IS NULL
), sc AS (
    SELECT pickup_date,
           count(*) / (count(DISTINCT driver_id) + max(CASE WHEN driver_id IS NULL THEN 1 ELSE 0 END)) AS value
    FROM c GROUP BY pickup_date
), sn AS (
    SELECT pickup_date,
           count(*) / (count(DISTINCT driver_id) + max(CASE WHEN driver_id IS NULL THEN 1 ELSE 0 END)) AS value
    FROM n GROUP BY pickup_date
), joined AS (
    SELECT sc.pickup_date, sc.value AS cancellers, sn.value AS non_cancellers
    FROM sc LEFT JOIN sn ON sc.pickup_date IS NOT DISTINCT FROM sn.pickup_date
)
SELECT pickup_date, 'cancellers' AS variable, CAST(cancellers AS DOUBLE) AS value FROM joined
UNION ALL
SELECT pickup_date, 'non_cancellers', CAST(non_cancellers AS DOUBLE) FROM joined
