WITH marked AS (
    SELECT *, coalesce(status = '5' AND cancelled_by = 'driver', false) AS refused FROM trips
), total AS (
    SELECT count(*) AS requests, count(*) FILTER (WHERE refused) AS refused FROM marked
), counts AS (
    SELECT pickup_loc, drop_loc, part_of_day, weekday, count(*) AS requests, count(*) FILTER (WHERE refused) AS refused,
           grouping(pickup_loc) AS g1, grouping(drop_loc) AS g2, grouping(part_of_day) AS g3, grouping(weekday) AS g4
    FROM marked GROUP BY CUBE (pickup_loc, drop_loc, part_of_day, weekday)
)
SELECT pickup_loc, drop_loc, part_of_day, weekday, c.requests, c.refused AS driver_cancellations,
       c.refused / CAST(t.refused AS DOUBLE) AS support,
       (c.refused / CAST(c.requests AS DOUBLE)) / (t.refused / CAST(t.requests AS DOUBLE)) AS lift
FROM counts c, total t
WHERE g1 + g2 + g3 + g4 < 4 AND c.refused * 100 >= t.refused AND t.refused > 0
  AND (g1 = 1 OR pickup_loc IS NOT NULL) AND (g2 = 1 OR drop_loc IS NOT NULL)
  AND (g3 = 1 OR part_of_day IS NOT NULL) AND (g4 = 1 OR weekday IS NOT NULL)
