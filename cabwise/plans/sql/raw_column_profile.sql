-- One row per raw column: rows, nulls and, for numbers, min, quartiles (linear interpolation), mean, max.
SELECT 'order_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count(order_id) AS n_missing, CAST(min(order_id) AS DOUBLE) AS min, CAST(quantile_cont(order_id, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(order_id, 0.5) AS DOUBLE) AS median, CAST(avg(order_id) AS DOUBLE) AS mean, CAST(quantile_cont(order_id, 0.75) AS DOUBLE) AS q3, CAST(max(order_id) AS DOUBLE) AS max FROM bookings
UNION ALL
SELECT 'driver_id' AS column_name, 2 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(driver_id) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM bookings
UNION ALL
SELECT 'status' AS column_name, 3 AS position, 'int' AS data_type, count(*) AS n_rows, count(*) - count(status) AS n_missing, CAST(min(status) AS DOUBLE) AS min, CAST(quantile_cont(status, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(status, 0.5) AS DOUBLE) AS median, CAST(avg(status) AS DOUBLE) AS mean, CAST(quantile_cont(status, 0.75) AS DOUBLE) AS q3, CAST(max(status) AS DOUBLE) AS max FROM bookings
UNION ALL
SELECT 'cancelled_by' AS column_name, 4 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(cancelled_by) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM bookings
UNION ALL
SELECT 'pickup_loc' AS column_name, 5 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(pickup_loc) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM bookings
UNION ALL
SELECT 'drop_loc' AS column_name, 6 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(drop_loc) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM bookings
UNION ALL
SELECT 'pickup_time' AS column_name, 7 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(pickup_time) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM bookings
UNION ALL
SELECT 'start_time' AS column_name, 8 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(start_time) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM bookings
UNION ALL
SELECT 'drop_time' AS column_name, 9 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(drop_time) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM bookings
UNION ALL
SELECT 'travel_distance' AS column_name, 10 AS position, 'double' AS data_type, count(*) AS n_rows, count(*) - count(travel_distance) AS n_missing, CAST(min(travel_distance) AS DOUBLE) AS min, CAST(quantile_cont(travel_distance, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(travel_distance, 0.5) AS DOUBLE) AS median, CAST(avg(travel_distance) AS DOUBLE) AS mean, CAST(quantile_cont(travel_distance, 0.75) AS DOUBLE) AS q3, CAST(max(travel_distance) AS DOUBLE) AS max FROM bookings
