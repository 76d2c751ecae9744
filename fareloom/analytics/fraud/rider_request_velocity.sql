SELECT trip_id, rider_id, requested_at,
       count(*) OVER last_hour AS requests_1h, count(*) OVER last_day AS requests_24h,
       (sum(failed_payment_count) OVER last_day)::BIGINT AS failed_payments_24h,
       sum(successful_payment_amount) OVER last_day AS amount_24h
FROM fct_trips
WHERE rider_id IS NOT NULL AND requested_at IS NOT NULL
WINDOW history AS (PARTITION BY rider_id ORDER BY epoch_us(requested_at)),
       last_hour AS (history RANGE 3599999999 PRECEDING),
       last_day AS (history RANGE 86399999999 PRECEDING)
