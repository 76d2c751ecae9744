SELECT rider_id, driver_id, count(*) AS pair_trips, rider_trips, driver_trips,
       pair_trips * all_trips / (rider_trips * driver_trips) AS lift,
       count(*) FILTER (flagged) AS flagged_trips, sum(net_revenue) AS net_revenue
FROM (
    SELECT *, count(*) OVER (PARTITION BY rider_id) AS rider_trips,
           count(*) OVER (PARTITION BY driver_id) AS driver_trips, count(*) OVER () AS all_trips
    FROM dated_trips
    WHERE completed AND rider_id IS NOT NULL AND driver_id IS NOT NULL
)
GROUP BY rider_id, driver_id, rider_trips, driver_trips, all_trips
HAVING pair_trips >= 5 AND 4 * pair_trips >= rider_trips AND 10 * pair_trips >= driver_trips
