WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY created_at, payment_id) AS turn
    FROM stg_payments
    WHERE trip_id IS NOT NULL AND created_at IS NOT NULL
), failure AS (
    SELECT DISTINCT ON (trip_id) * FROM attempts WHERE payment_status = 'failed' ORDER BY turn
), recovery AS (
    SELECT DISTINCT ON (a.trip_id) a.*
    FROM attempts a JOIN failure f ON f.trip_id = a.trip_id AND f.turn < a.turn
    WHERE a.payment_status = 'success'
    ORDER BY a.turn
)
SELECT f.trip_id, f.created_at AS first_failed_at, f.payment_provider AS failed_provider,
       (SELECT count(*) FROM attempts a
        WHERE a.trip_id = f.trip_id AND a.payment_status = 'failed'
          AND ifnull(a.turn < r.turn, true)) AS failures_before_recovery,
       r.payment_id AS recovery_payment_id, r.payment_provider AS recovery_provider,
       (epoch_us(r.created_at) - epoch_us(f.created_at)) // 1000000 AS seconds_to_recover
FROM failure f LEFT JOIN recovery r ON r.trip_id = f.trip_id
