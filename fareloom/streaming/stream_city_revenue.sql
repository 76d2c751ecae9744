SELECT city_id, date_key, count(*) AS trips, count(*) FILTER (completed) AS completed_trips,
       sum(net_revenue) AS net_revenue
FROM dated_trips
GROUP BY ALL
