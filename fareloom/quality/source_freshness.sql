SELECT table_name, max(stamp) AS max_loaded_at,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(max_loaded_at)) / 1e6
           AS age_seconds,
       CASE WHEN age_seconds <= 3600 THEN 'pass' WHEN age_seconds <= 7200 THEN 'warn' ELSE 'error'
       END AS status
FROM $declared_columns LEFT JOIN raw_records USING (table_name)
WHERE is_key
GROUP BY table_name
