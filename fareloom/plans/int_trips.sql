SELECT t.* RENAME (is_corporate_trip AS corporate_trip_flag),
       if(picked_up_at <= dropped_off_at,
          (epoch_us(dropped_off_at) - epoch_us(picked_up_at)) // 60000000,
          NULL) AS trip_duration_minutes,
       ifnull(p.successful_payment_amount, 0) AS successful_payment_amount,
       ifnull(p.successful_payment_fee, 0) AS successful_payment_fee,
       ifnull(p.failed_payment_count, 0) AS failed_payment_count,
       ifnull(p.payment_count > 1, false) AS multiple_payment_attempts_flag,
       ifnull(p.successful_payment_count > 1, false) AS duplicate_successful_payment_flag,
       ifnull(p.successful_payment_amount - p.successful_payment_fee, 0) AS net_revenue,
       if(p.failed_payment_count > 0, trip_status = 'completed', false)
           AS failed_payment_on_completed_trip,
       surge_multiplier > 10 AS extreme_surge_flag
FROM stg_trips t LEFT JOIN int_payments p USING (trip_id)
