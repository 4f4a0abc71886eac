WITH cancellers AS (
    SELECT DISTINCT driver_id FROM trips
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver' AND driver_id IS NOT NULL
), requests AS (
    SELECT t.part_of_day, c.driver_id IS NOT NULL AS by_canceller
    FROM trips t LEFT JOIN cancellers c ON t.driver_id = c.driver_id
    WHERE t.drop_loc = 'Airport'
)
SELECT part_of_day,
       count(*) AS requests,
       count(*) FILTER (WHERE by_canceller) AS canceller_requests,
       CAST(count(*) FILTER (WHERE by_canceller) AS DOUBLE) / count(*) AS canceller_share
FROM requests
GROUP BY part_of_day
ORDER BY canceller_share DESC NULLS LAST, part_of_day ASC NULLS LAST
