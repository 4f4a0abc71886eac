-- Per raw time column, over distinct raw rows: missing, parsed and malformed values.
WITH distinct_raw AS (
    SELECT DISTINCT order_id, driver_id, status, cancelled_by, pickup_loc, drop_loc,
           pickup_time, start_time, drop_time, travel_distance
    FROM bookings
)
SELECT 'pickup_time' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE (pickup_time IS NULL OR pickup_time = 'NULL')) AS n_missing,
       count(*) FILTER (WHERE NOT (pickup_time IS NULL OR pickup_time = 'NULL') AND coalesce((try_cast((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).h AS INT) <= 23 AND try_cast((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).mi AS INT) <= 59 AND try_cast((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).y || '-' || lpad((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).m, 2, '0') || '-' || lpad((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).d, 2, '0') AS DATE) IS NOT NULL), false)) AS n_parsed,
       count(*) FILTER (WHERE NOT (pickup_time IS NULL OR pickup_time = 'NULL') AND NOT coalesce((try_cast((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).h AS INT) <= 23 AND try_cast((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).mi AS INT) <= 59 AND try_cast((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).y || '-' || lpad((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).m, 2, '0') || '-' || lpad((regexp_extract(pickup_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).d, 2, '0') AS DATE) IS NOT NULL), false)) AS n_invalid
FROM distinct_raw
UNION ALL
SELECT 'start_time' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE (start_time IS NULL OR start_time = 'NULL')) AS n_missing,
       count(*) FILTER (WHERE NOT (start_time IS NULL OR start_time = 'NULL') AND coalesce((try_cast((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).h AS INT) <= 23 AND try_cast((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).mi AS INT) <= 59 AND try_cast((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).y || '-' || lpad((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).m, 2, '0') || '-' || lpad((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).d, 2, '0') AS DATE) IS NOT NULL), false)) AS n_parsed,
       count(*) FILTER (WHERE NOT (start_time IS NULL OR start_time = 'NULL') AND NOT coalesce((try_cast((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).h AS INT) <= 23 AND try_cast((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).mi AS INT) <= 59 AND try_cast((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).y || '-' || lpad((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).m, 2, '0') || '-' || lpad((regexp_extract(start_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).d, 2, '0') AS DATE) IS NOT NULL), false)) AS n_invalid
FROM distinct_raw
UNION ALL
SELECT 'drop_time' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE (drop_time IS NULL OR drop_time = 'NULL')) AS n_missing,
       count(*) FILTER (WHERE NOT (drop_time IS NULL OR drop_time = 'NULL') AND coalesce((try_cast((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).h AS INT) <= 23 AND try_cast((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).mi AS INT) <= 59 AND try_cast((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).y || '-' || lpad((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).m, 2, '0') || '-' || lpad((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).d, 2, '0') AS DATE) IS NOT NULL), false)) AS n_parsed,
       count(*) FILTER (WHERE NOT (drop_time IS NULL OR drop_time = 'NULL') AND NOT coalesce((try_cast((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).h AS INT) <= 23 AND try_cast((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).mi AS INT) <= 59 AND try_cast((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).y || '-' || lpad((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).m, 2, '0') || '-' || lpad((regexp_extract(drop_time, '^\s*(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})', ['d', 'm', 'y', 'h', 'mi'])).d, 2, '0') AS DATE) IS NOT NULL), false)) AS n_invalid
FROM distinct_raw
