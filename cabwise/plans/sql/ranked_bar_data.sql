WITH counts AS (
    SELECT pickup_loc, count(*) AS value FROM trips
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver'
    GROUP BY pickup_loc
)
SELECT CAST(row_number() OVER (ORDER BY value DESC, pickup_loc ASC NULLS LAST) AS INTEGER) AS position,
       pickup_loc AS category, value
FROM counts
ORDER BY value DESC, pickup_loc ASC NULLS LAST
LIMIT 10
