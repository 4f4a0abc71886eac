WITH a AS (
    SELECT * FROM trips
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver' AND part_of_day = 'Afternoon'
), cohort AS (
    SELECT * FROM trips WHERE driver_id IN (SELECT DISTINCT driver_id FROM a WHERE driver_id IS NOT NULL)
    UNION ALL
    SELECT * FROM a WHERE driver_id IS NULL
), labelled AS (
    SELECT *, CASE WHEN drop_loc = 'Airport' THEN 'Airport_Drop'
                   WHEN drop_loc IS NOT NULL THEN 'Non_Airport_Drop' END AS drop_class
    FROM cohort
)
SELECT drop_class,
       CASE WHEN count(travel_distance) = count(*)
            THEN CAST(sum(CAST(travel_distance AS DECIMAL(18, 6))) AS DOUBLE) / count(*) END AS avg_dist
FROM labelled WHERE part_of_day = 'Afternoon'
GROUP BY drop_class
ORDER BY avg_dist DESC NULLS LAST, drop_class ASC NULLS LAST
LIMIT 10
