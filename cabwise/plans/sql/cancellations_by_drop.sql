SELECT drop_loc, count(*) AS frequency
FROM trips WHERE status = '5'
GROUP BY drop_loc
ORDER BY frequency DESC, drop_loc ASC NULLS LAST
