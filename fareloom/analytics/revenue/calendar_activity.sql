SELECT d.*, count(trip_id) AS requests, count(*) FILTER (completed) AS completed_trips,
       ifnull(sum(successful_payment_amount), 0) AS gross_revenue,
       ifnull(sum(net_revenue), 0) AS net_revenue
FROM dim_date d LEFT JOIN dated_trips USING (date_key)
GROUP BY ALL
