SELECT pickup_loc,
       CASE WHEN count(travel_distance) = count(*)
            THEN CAST(sum(CAST(travel_distance AS DECIMAL(18, 6))) AS DOUBLE) / count(*) END AS avg_dist
FROM trips WHERE status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver'
GROUP BY pickup_loc
ORDER BY avg_dist DESC NULLS LAST, pickup_loc ASC NULLS LAST
LIMIT 10
