WITH distinct_raw AS (
    SELECT DISTINCT order_id, driver_id, status, cancelled_by, pickup_loc, drop_loc,
           pickup_time, start_time, drop_time, travel_distance
    FROM bookings
), adc AS (
    SELECT * FROM trips WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver'
)
SELECT (SELECT count(*) FROM bookings) AS raw_rows,
       (SELECT count(*) FROM distinct_raw) AS distinct_rows,
       (SELECT count(*) FROM distinct_raw WHERE status = 5 AND drop_time IS NOT NULL AND drop_time <> 'NULL')
           AS removed_cancelled_with_drop,
       (SELECT count(*) FROM distinct_raw WHERE status = 4 AND cancelled_by IS NOT NULL AND cancelled_by <> 'NULL')
           AS removed_completed_with_canceller,
       (SELECT count(*) FROM trips) AS clean_rows,
       (SELECT count(*) FROM trips WHERE drop_loc = 'Airport') AS airport_drops,
       (SELECT count(*) FROM adc) AS adc,
       (SELECT count(*) FROM adc WHERE driver_id IS NULL) AS adc_no_driver,
       (SELECT count(*) FROM trips WHERE pickup_time IS NULL) AS missing_pickup_time,
       (SELECT count(*) FROM trips WHERE travel_distance IS NULL) AS missing_distance,
       (SELECT count(DISTINCT driver_id) FROM trips) AS known_drivers,
       (SELECT count(DISTINCT driver_id) FROM adc) AS all_day_cohort_drivers,
       (SELECT count(DISTINCT driver_id) FROM adc WHERE part_of_day = 'Afternoon') AS afternoon_cohort_drivers
