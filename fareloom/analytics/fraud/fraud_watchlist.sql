SELECT account_type, account_id, count(*) AS trips, count(*) FILTER (flagged) AS flagged_trips,
       count(*) FILTER (multiple_payment_attempts_flag) AS multiple_attempt_trips,
       count(*) FILTER (duplicate_successful_payment_flag) AS duplicate_payment_trips,
       count(*) FILTER (failed_payment_on_completed_trip) AS failed_payment_trips,
       count(*) FILTER (extreme_surge_flag) AS extreme_surge_trips,
       flagged_trips / trips AS flagged_share,
       sum(net_revenue) FILTER (flagged) AS flagged_net_revenue,
       rank() OVER (PARTITION BY account_type ORDER BY flagged_trips DESC) AS watch_rank
FROM (
    SELECT 'rider' AS account_type, rider_id AS account_id, * FROM dated_trips
    UNION ALL SELECT 'driver', driver_id, * FROM dated_trips
)
WHERE account_id IS NOT NULL
GROUP BY account_type, account_id
HAVING flagged_trips > 0
