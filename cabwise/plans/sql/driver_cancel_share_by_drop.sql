-- Written in join form: driver counts left-joined to all cancellation counts.
WITH d AS (
    SELECT drop_loc, count(*) AS n FROM trips
    WHERE status = '5' AND cancelled_by = 'driver' GROUP BY drop_loc
), t AS (
    SELECT drop_loc, count(*) AS n FROM trips WHERE status = '5' GROUP BY drop_loc
), top_d AS (
    SELECT * FROM d ORDER BY n DESC, drop_loc ASC NULLS LAST LIMIT 10
)
SELECT top_d.drop_loc,
       CAST(CAST(round_even(top_d.n * 100.0 / t.n, 0) AS BIGINT) AS VARCHAR) || '%' AS driver_cancel_proportion
FROM top_d LEFT JOIN t ON top_d.drop_loc IS NOT DISTINCT FROM t.drop_loc
ORDER BY top_d.n DESC, top_d.drop_loc ASC NULLS LAST
