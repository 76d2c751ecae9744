SELECT city_id,
       CASE WHEN surge_multiplier > 10 THEN 'extreme' WHEN surge_multiplier > 2 THEN 'high'
            WHEN surge_multiplier > 1.5 THEN 'medium' WHEN surge_multiplier > 1 THEN 'low'
            WHEN surge_multiplier <= 1 THEN 'none' ELSE 'unknown'
       END AS surge_band,
       count(*) AS requests, count(*) FILTER (trip_status = 'cancelled') AS cancelled_trips,
       cancelled_trips / requests AS cancellation_rate,
       requests / sum(count(*)) OVER (PARTITION BY city_id) AS request_share,
       sum(net_revenue) AS net_revenue,
       avg(actual_fare_amount) FILTER (completed) AS mean_completed_fare
FROM dated_trips
GROUP BY city_id, surge_band
