WITH charges AS (
    SELECT *,
           row_number() OVER (PARTITION BY trip_id ORDER BY created_at NULLS LAST, payment_id) turn
    FROM stg_payments
    WHERE payment_status = 'success'
)
SELECT c.payment_id, c.trip_id, o.payment_id AS original_payment_id, c.payment_amount, c.currency,
       (epoch_us(c.created_at) - epoch_us(o.created_at)) // 1000000 AS seconds_after_original,
       c.payment_amount IS NOT DISTINCT FROM o.payment_amount
           AND c.currency IS NOT DISTINCT FROM o.currency
           AND c.payment_provider IS NOT DISTINCT FROM o.payment_provider AS same_charge
FROM charges c JOIN charges o ON o.trip_id = c.trip_id AND o.turn = 1 AND c.turn > 1
