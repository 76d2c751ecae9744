SELECT trip_id,
       count(*) AS payment_count,
       count(*) FILTER (payment_status = 'success') AS successful_payment_count,
       ifnull(sum(payment_amount) FILTER (payment_status = 'success'), 0)
           AS successful_payment_amount,
       ifnull(sum(payment_fee) FILTER (payment_status = 'success'), 0) AS successful_payment_fee,
       count(*) FILTER (payment_status = 'failed') AS failed_payment_count,
       payment_count > 1 AS multiple_payment_attempts_flag,
       successful_payment_count > 1 AS duplicate_successful_payment_flag
FROM stg_payments
GROUP BY trip_id
