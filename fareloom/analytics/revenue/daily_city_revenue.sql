WITH usable AS (
    SELECT * FROM dated_trips SEMI JOIN dim_date USING (date_key) WHERE city_id IS NOT NULL
), city_days AS (
    SELECT city_id,
           unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE trip_date
    FROM usable GROUP BY city_id
), daily AS (
    SELECT city_id, trip_date, count(trip_id) AS requests,
           count(*) FILTER (completed) AS completed_trips,
           ifnull(sum(successful_payment_amount), 0) AS gross_revenue,
           ifnull(sum(net_revenue), 0) AS net_revenue
    FROM city_days LEFT JOIN usable USING (city_id, trip_date)
    GROUP BY ALL
)
SELECT *,
       sum(net_revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS net_revenue_7d,
       sum(net_revenue) OVER days AS net_revenue_to_date
FROM daily
WINDOW days AS (PARTITION BY city_id ORDER BY trip_date)
