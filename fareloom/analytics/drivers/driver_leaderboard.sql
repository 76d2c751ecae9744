SELECT ranked.*, driver_status, rating, driver_lifetime_trips
FROM (
    SELECT city_id, trip_month,
           row_number() OVER (
               PARTITION BY city_id, trip_month
               ORDER BY sum(net_revenue) DESC, count(*) DESC, driver_id
           )::INTEGER AS place,
           driver_id, count(*) AS completed_trips, sum(net_revenue) AS net_revenue
    FROM dated_trips
    WHERE completed AND driver_id IS NOT NULL AND city_id IS NOT NULL AND trip_month IS NOT NULL
    GROUP BY city_id, trip_month, driver_id
) ranked
LEFT JOIN dim_driver USING (driver_id)
WHERE place <= 10
