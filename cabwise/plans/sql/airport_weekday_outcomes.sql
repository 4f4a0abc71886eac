-- Written in join form: the total per weekday left-joined to the two partial counts, then made long.
WITH total AS (
    SELECT weekday, count(*) AS n FROM trips WHERE drop_loc = 'Airport' GROUP BY weekday
), fulfilled AS (
    SELECT weekday, count(*) AS n FROM trips WHERE status = '4' AND drop_loc = 'Airport' GROUP BY weekday
), cancelled AS (
    SELECT weekday, count(*) AS n FROM trips
    WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver' GROUP BY weekday
), wide AS (
    SELECT total.weekday, total.n AS total_pickups, fulfilled.n AS fulfilled_pickups, cancelled.n AS cancelled_pickups
    FROM total
    LEFT JOIN fulfilled ON total.weekday IS NOT DISTINCT FROM fulfilled.weekday
    LEFT JOIN cancelled ON total.weekday IS NOT DISTINCT FROM cancelled.weekday
)
SELECT weekday, 'total_pickups' AS variable, total_pickups AS value FROM wide
UNION ALL SELECT weekday, 'fulfilled_pickups', fulfilled_pickups FROM wide
UNION ALL SELECT weekday, 'cancelled_pickups', cancelled_pickups FROM wide
