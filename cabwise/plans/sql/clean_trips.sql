-- Clean trips from raw bookings (DuckDB): de-duplicate, validate, parse day-first times, derive features.
WITH distinct_raw AS (
    SELECT DISTINCT order_id, driver_id, status, cancelled_by, pickup_loc, drop_loc,
           pickup_time, start_time, drop_time, travel_distance
    FROM bookings
), valid AS (
    SELECT * FROM distinct_raw
    WHERE NOT coalesce(status = 5 AND drop_time IS NOT NULL AND drop_time <> 'NULL', false)
      AND NOT coalesce(status = 4 AND cancelled_by IS NOT NULL AND cancelled_by <> 'NULL', false)
), fields AS (
    SELECT *,
           regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi']) AS pf,
           regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi']) AS sf,
           regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi']) AS df
    FROM valid
), stamped AS (
    SELECT *,
           CASE WHEN try_cast(pf.h AS INT) <= 23 AND try_cast(pf.mi AS INT) <= 59
                THEN CAST(try_cast(pf.y || '-' || lpad(pf.m, 2, '0') || '-' || lpad(pf.d, 2, '0') AS DATE) AS TIMESTAMP)
                     + to_hours(try_cast(pf.h AS INT)) + to_minutes(try_cast(pf.mi AS INT)) END AS pickup_ts,
           CASE WHEN try_cast(sf.h AS INT) <= 23 AND try_cast(sf.mi AS INT) <= 59
                THEN CAST(try_cast(sf.y || '-' || lpad(sf.m, 2, '0') || '-' || lpad(sf.d, 2, '0') AS DATE) AS TIMESTAMP)
                     + to_hours(try_cast(sf.h AS INT)) + to_minutes(try_cast(sf.mi AS INT)) END AS start_ts,
           CASE WHEN try_cast(df.h AS INT) <= 23 AND try_cast(df.mi AS INT) <= 59
                THEN CAST(try_cast(df.y || '-' || lpad(df.m, 2, '0') || '-' || lpad(df.d, 2, '0') AS DATE) AS TIMESTAMP)
                     + to_hours(try_cast(df.h AS INT)) + to_minutes(try_cast(df.mi AS INT)) END AS drop_ts
    FROM fields
)
SELECT order_id,
       nullif(driver_id, 'NULL') AS driver_id,
       CAST(status AS VARCHAR) AS status,
       nullif(cancelled_by, 'NULL') AS cancelled_by,
       pickup_loc,
       drop_loc,
       pickup_ts AS pickup_time,
       CAST(travel_distance AS DOUBLE) AS travel_distance,
       coalesce(CAST(epoch(drop_ts) - epoch(start_ts) AS BIGINT), 0) AS duration_seconds,
       coalesce(CAST(epoch(drop_ts) - epoch(start_ts) AS BIGINT), 0) / 86400.0 AS time_taken,
       CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
       CASE WHEN hour(pickup_ts) BETWEEN 4 AND 9 THEN 'Morning'
            WHEN hour(pickup_ts) BETWEEN 10 AND 15 THEN 'Afternoon'
            WHEN hour(pickup_ts) BETWEEN 16 AND 21 THEN 'Evening'
            WHEN hour(pickup_ts) >= 22 OR hour(pickup_ts) <= 3 THEN 'Night' END AS part_of_day,
       dayname(pickup_ts) AS weekday,
       CAST(pickup_ts AS DATE) AS pickup_date
FROM stamped
