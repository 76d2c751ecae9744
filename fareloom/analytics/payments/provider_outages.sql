WITH failing AS (
    SELECT payment_provider, time_bucket(INTERVAL 1 HOUR, created_at, 'UTC') AS hour_start,
           count(*) AS attempts, count(*) FILTER (payment_status = 'failed') AS failures,
           ifnull(sum(payment_amount) FILTER (payment_status = 'failed'), 0) AS failed_amount
    FROM stg_payments
    WHERE payment_status IN ('success', 'failed')
      AND payment_provider IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
    HAVING failures >= 3 AND 2 * failures >= attempts
), onsets AS (
    SELECT payment_provider, hour_start AS started_at
    FROM failing f
    ANTI JOIN failing e
        ON e.payment_provider = f.payment_provider AND e.hour_start + INTERVAL 1 HOUR = f.hour_start
)
SELECT f.payment_provider, started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       sum(attempts)::BIGINT AS attempts, sum(failures)::BIGINT AS failures,
       sum(failed_amount) AS failed_amount
FROM failing f
ASOF JOIN onsets o ON f.payment_provider = o.payment_provider AND hour_start >= started_at
GROUP BY ALL
