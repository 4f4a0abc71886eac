-- Written in the sub-query form: IN over the afternoon cancellers, plus the driverless rows.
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
SELECT order_id, pickup_date, driver_id, part_of_day, drop_loc, time_taken, travel_distance, cancelled_by, status, drop_class
FROM labelled
