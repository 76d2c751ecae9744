SELECT grouping(corporate_trip_flag, payment_method, city_id)::INTEGER AS rolled_up,
       corporate_trip_flag, payment_method, city_id,
       count(*) AS trips, count(DISTINCT rider_id) AS riders,
       ifnull(sum(net_revenue), 0) AS net_revenue,
       avg(trip_duration_minutes) AS mean_duration_minutes
FROM dated_trips
WHERE completed
GROUP BY CUBE (corporate_trip_flag, payment_method, city_id)
