WITH offered AS (
    SELECT city_id, requested_at AS offered_at, false AS recovered,
           CASE WHEN driver_id IS NULL THEN 1
                WHEN picked_up_at IS NULL THEN 2
                WHEN trip_status IS DISTINCT FROM 'completed' THEN 3
                WHEN successful_payment_amount <= 0 THEN 4
                ELSE 5
           END AS stage
    FROM fct_trips
    UNION ALL
    SELECT city_id, quoted_at,
           EXISTS (
               FROM fct_trips t
               WHERE t.rider_id = q.rider_id AND requested_at > quoted_at
                 AND requested_at <= quoted_at + INTERVAL 30 MINUTE
           ),
           0
    FROM (SELECT DISTINCT * FROM lost_quotes) q
)
SELECT city_id, date_trunc('week', offered_at AT TIME ZONE 'UTC')::DATE AS week_start,
       count(*) AS offers,
       count(*) FILTER (stage >= 1) AS requests,
       count(*) FILTER (stage >= 2) AS assigned,
       count(*) FILTER (stage >= 3) AS picked_up,
       count(*) FILTER (stage >= 4) AS completed,
       count(*) FILTER (stage >= 5) AS paid,
       completed / offers AS conversion_rate,
       count(*) FILTER (recovered) AS recovered_quotes
FROM offered
GROUP BY city_id, week_start
