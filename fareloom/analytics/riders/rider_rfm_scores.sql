SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY trips) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INTEGER
           AS value_score,
       rank() OVER (ORDER BY net_revenue DESC) AS value_rank
FROM (
    SELECT rider_id, (DATE '2025-04-01' - max(trip_date))::INTEGER AS recency_days,
           count(*) AS trips, sum(net_revenue) AS net_revenue
    FROM dated_trips
    WHERE completed AND rider_id IS NOT NULL AND trip_date < DATE '2025-04-01'
    GROUP BY rider_id
)
