SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       if(gap_seconds > 7200, 'error', 'warn') AS status
FROM (
    SELECT table_name, stamp AS gap_start,
           lead(stamp) OVER (PARTITION BY table_name ORDER BY stamp) AS gap_end
    FROM raw_records
)
WHERE gap_seconds > 3600
