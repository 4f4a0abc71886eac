-- One row per clean trips column; times as wall-clock seconds since 1970, dates as days since 1970.
SELECT 'order_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count(order_id) AS n_missing, CAST(min(order_id) AS DOUBLE) AS min, CAST(quantile_cont(order_id, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(order_id, 0.5) AS DOUBLE) AS median, CAST(avg(order_id) AS DOUBLE) AS mean, CAST(quantile_cont(order_id, 0.75) AS DOUBLE) AS q3, CAST(max(order_id) AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'driver_id' AS column_name, 2 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(driver_id) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'status' AS column_name, 3 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(status) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'cancelled_by' AS column_name, 4 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(cancelled_by) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'pickup_loc' AS column_name, 5 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(pickup_loc) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'drop_loc' AS column_name, 6 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(drop_loc) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'pickup_time' AS column_name, 7 AS position, 'timestamp_ntz' AS data_type, count(*) AS n_rows, count(*) - count(pickup_time) AS n_missing, CAST(min(epoch(pickup_time)) AS DOUBLE) AS min, CAST(quantile_cont(epoch(pickup_time), 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(epoch(pickup_time), 0.5) AS DOUBLE) AS median, CAST(avg(epoch(pickup_time)) AS DOUBLE) AS mean, CAST(quantile_cont(epoch(pickup_time), 0.75) AS DOUBLE) AS q3, CAST(max(epoch(pickup_time)) AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'travel_distance' AS column_name, 8 AS position, 'double' AS data_type, count(*) AS n_rows, count(*) - count(travel_distance) AS n_missing, CAST(min(travel_distance) AS DOUBLE) AS min, CAST(quantile_cont(travel_distance, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(travel_distance, 0.5) AS DOUBLE) AS median, CAST(avg(travel_distance) AS DOUBLE) AS mean, CAST(quantile_cont(travel_distance, 0.75) AS DOUBLE) AS q3, CAST(max(travel_distance) AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'duration_seconds' AS column_name, 9 AS position, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count(duration_seconds) AS n_missing, CAST(min(duration_seconds) AS DOUBLE) AS min, CAST(quantile_cont(duration_seconds, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(duration_seconds, 0.5) AS DOUBLE) AS median, CAST(avg(duration_seconds) AS DOUBLE) AS mean, CAST(quantile_cont(duration_seconds, 0.75) AS DOUBLE) AS q3, CAST(max(duration_seconds) AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'time_taken' AS column_name, 10 AS position, 'double' AS data_type, count(*) AS n_rows, count(*) - count(time_taken) AS n_missing, CAST(min(time_taken) AS DOUBLE) AS min, CAST(quantile_cont(time_taken, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(time_taken, 0.5) AS DOUBLE) AS median, CAST(avg(time_taken) AS DOUBLE) AS mean, CAST(quantile_cont(time_taken, 0.75) AS DOUBLE) AS q3, CAST(max(time_taken) AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'pickup_hour' AS column_name, 11 AS position, 'int' AS data_type, count(*) AS n_rows, count(*) - count(pickup_hour) AS n_missing, CAST(min(pickup_hour) AS DOUBLE) AS min, CAST(quantile_cont(pickup_hour, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(pickup_hour, 0.5) AS DOUBLE) AS median, CAST(avg(pickup_hour) AS DOUBLE) AS mean, CAST(quantile_cont(pickup_hour, 0.75) AS DOUBLE) AS q3, CAST(max(pickup_hour) AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'part_of_day' AS column_name, 12 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(part_of_day) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'weekday' AS column_name, 13 AS position, 'string' AS data_type, count(*) AS n_rows, count(*) - count(weekday) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max FROM trips
UNION ALL
SELECT 'pickup_date' AS column_name, 14 AS position, 'date' AS data_type, count(*) AS n_rows, count(*) - count(pickup_date) AS n_missing, CAST(min(date_diff('day', DATE '1970-01-01', pickup_date)) AS DOUBLE) AS min, CAST(quantile_cont(date_diff('day', DATE '1970-01-01', pickup_date), 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(date_diff('day', DATE '1970-01-01', pickup_date), 0.5) AS DOUBLE) AS median, CAST(avg(date_diff('day', DATE '1970-01-01', pickup_date)) AS DOUBLE) AS mean, CAST(quantile_cont(date_diff('day', DATE '1970-01-01', pickup_date), 0.75) AS DOUBLE) AS q3, CAST(max(date_diff('day', DATE '1970-01-01', pickup_date)) AS DOUBLE) AS max FROM trips
