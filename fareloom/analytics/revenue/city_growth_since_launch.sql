WITH monthly AS (
    SELECT city_id, trip_month, city_name,
           date_diff('month', launch_date, trip_month)::INTEGER AS months_since_launch,
           count(*) AS completed_trips, count(DISTINCT rider_id) AS active_riders,
           count(DISTINCT driver_id) AS active_drivers, sum(net_revenue) AS net_revenue
    FROM dated_trips JOIN dim_city USING (city_id)
    WHERE completed AND requested_at IS NOT NULL
    GROUP BY ALL
)
SELECT now.*,
       now.completed_trips / m.completed_trips - 1 AS month_growth,
       now.completed_trips / y.completed_trips - 1 AS year_growth
FROM monthly now
LEFT JOIN monthly m ON m.city_id = now.city_id AND m.trip_month + INTERVAL 1 MONTH = now.trip_month
LEFT JOIN monthly y ON y.city_id = now.city_id AND y.trip_month + INTERVAL 1 YEAR = now.trip_month
