SELECT cancelled_by, count(*) AS frequency
FROM trips WHERE status = '5' AND drop_loc = 'Airport'
GROUP BY cancelled_by
ORDER BY frequency DESC, cancelled_by ASC NULLS LAST
LIMIT 10
