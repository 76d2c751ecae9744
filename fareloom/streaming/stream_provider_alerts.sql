SELECT provider AS payment_provider,
       time_bucket(INTERVAL 15 MINUTE, created_at - to_minutes(earlier), 'UTC') AS window_start,
       count(DISTINCT payment_id) AS attempts,
       count(DISTINCT payment_id) FILTER (status = 'failed') AS failures,
       failures >= 3 AND 2 * failures >= attempts AS alert
FROM (
    SELECT *, lower(trim(payment_provider, $white_space)) AS provider,
           lower(trim(payment_status, $white_space)) AS status, unnest([0, 15, 30, 45]) AS earlier
    FROM payments_raw
)
WHERE epoch_us(_airbyte_extracted_at) - epoch_us(created_at) BETWEEN 0 AND 86400000000
  AND payment_id IS NOT NULL AND provider IS NOT NULL AND status IN ('success', 'failed')
GROUP BY provider, window_start
