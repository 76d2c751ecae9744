SELECT CASE WHEN p.trip_id IS NULL THEN 'no_trip_id'
            WHEN t.trip_id IS NULL THEN 'unknown_trip'
            WHEN trip_status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN r.rider_id IS NULL THEN 'unknown_rider'
            ELSE 'lifetime_value'
       END AS bucket,
       currency, count(*) AS payments,
       sum(ifnull(payment_amount, 0)) AS amount, sum(ifnull(payment_fee, 0)) AS fee,
       sum(ifnull(payment_amount, 0) - ifnull(payment_fee, 0)) AS net
FROM stg_payments p
LEFT JOIN stg_trips t ON t.trip_id = p.trip_id
LEFT JOIN stg_riders r ON r.rider_id = t.rider_id
WHERE payment_status = 'success'
GROUP BY ALL
