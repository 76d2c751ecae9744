-- The fact with the terms that the reports share.
SELECT *,
       (requested_at AT TIME ZONE 'UTC')::DATE AS trip_date,
       date_trunc('month', trip_date)::DATE AS trip_month,
       trip_status IS NOT DISTINCT FROM 'completed' AS completed,
       ifnull(multiple_payment_attempts_flag OR duplicate_successful_payment_flag
              OR failed_payment_on_completed_trip OR extreme_surge_flag, false) AS flagged
FROM fct_trips
