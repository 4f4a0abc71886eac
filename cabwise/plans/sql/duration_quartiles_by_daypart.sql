SELECT part_of_day, count(*) AS n,
       quantile_cont(time_taken, 0.25) AS q1,
       quantile_cont(time_taken, 0.5) AS median,
       quantile_cont(time_taken, 0.75) AS q3
FROM trips WHERE status = '4' AND drop_loc = 'Airport'
GROUP BY part_of_day
