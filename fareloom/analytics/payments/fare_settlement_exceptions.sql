SELECT trip_id, rider_id, payment_method,
       CASE WHEN actual_fare_amount IS NULL THEN 'no_fare'
            WHEN successful_payment_amount = 0 THEN 'unpaid'
            WHEN successful_payment_amount < actual_fare_amount THEN 'underpaid'
            ELSE 'overpaid'
       END AS problem,
       actual_fare_amount, successful_payment_amount,
       actual_fare_amount - successful_payment_amount AS balance,
       failed_payment_count, (DATE '2025-04-01' - trip_date)::INTEGER AS age_days
FROM dated_trips
WHERE completed AND actual_fare_amount IS DISTINCT FROM successful_payment_amount
