SELECT CASE WHEN grouping(weekday) + grouping(part_of_day) + grouping(pickup_loc) = 3 THEN 'all'
            ELSE concat_ws(',', CASE WHEN grouping(weekday) = 0 THEN 'weekday' END,
                                CASE WHEN grouping(part_of_day) = 0 THEN 'part_of_day' END,
                                CASE WHEN grouping(pickup_loc) = 0 THEN 'pickup_loc' END) END AS level,
       weekday, part_of_day, pickup_loc, count(*) AS requests,
       count(*) FILTER (WHERE status = '4') AS completed,
       count(*) FILTER (WHERE status = '5' AND cancelled_by = 'driver') AS driver_cancellations
FROM trips WHERE drop_loc = 'Airport'
GROUP BY CUBE (weekday, part_of_day, pickup_loc)
