WITH verdicts AS (
    SELECT DISTINCT ON (trip_id) trip_id, lower(trim(verdict, $white_space)) AS verdict, net_revenue
    FROM fraud_reviews JOIN fct_trips USING (trip_id)
    ORDER BY reviewed_at DESC NULLS LAST, review_id DESC
), rules AS (
    SELECT unnest([
        'multiple_payment_attempts_flag', 'duplicate_successful_payment_flag',
        'failed_payment_on_completed_trip', 'extreme_surge_flag',
        'fraud_rings', 'collusion_pairs', 'overlapping_driver_trips'
    ]) AS rule_name
), raised AS (
    SELECT rule_name, trip_id
    FROM fct_trips UNPIVOT (is_raised FOR rule_name IN (
        multiple_payment_attempts_flag, duplicate_successful_payment_flag,
        failed_payment_on_completed_trip, extreme_surge_flag
    ))
    WHERE is_raised
    UNION
    SELECT 'fraud_rings', trip_id
    FROM fct_trips
    JOIN fraud_rings r ON r.account_type = 'rider' AND r.account_id = rider_id
    JOIN fraud_rings d ON d.account_type = 'driver' AND d.account_id = driver_id
    WHERE r.ring_id = d.ring_id
    UNION
    SELECT 'collusion_pairs', trip_id
    FROM fct_trips JOIN collusion_pairs USING (rider_id, driver_id)
    UNION
    SELECT 'overlapping_driver_trips', unnest([first_trip_id, second_trip_id])
    FROM overlapping_driver_trips
)
SELECT rule_name, count(trip_id) AS raised_trips,
       count(*) FILTER (verdict = 'confirmed') AS confirmed_trips,
       count(*) FILTER (verdict = 'cleared') AS cleared_trips,
       confirmed_trips / nullif(confirmed_trips + cleared_trips, 0) AS hit_rate,
       confirmed_trips / (SELECT nullif(count(*), 0) FROM verdicts WHERE verdict = 'confirmed')
           AS detection_rate,
       count(*) FILTER (verdict = 'confirmed' AND times_raised = 1) AS sole_catches,
       ifnull(sum(net_revenue) FILTER (verdict = 'confirmed'), 0) AS confirmed_net_revenue
FROM rules
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY trip_id) AS times_raised FROM raised)
    USING (rule_name)
LEFT JOIN verdicts USING (trip_id)
GROUP BY rule_name
