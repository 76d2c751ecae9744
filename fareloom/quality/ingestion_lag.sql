WITH versions AS (
    SELECT 'trips_raw' AS table_name, trip_id AS id, updated_at AS changed_at,
           _airbyte_extracted_at AS stamp
    FROM trips_raw
    UNION ALL
    SELECT 'payments_raw', payment_id, created_at, _airbyte_extracted_at FROM payments_raw
    UNION ALL
    SELECT 'driver_status_events_raw', event_id, event_timestamp, _airbyte_extracted_at
    FROM driver_status_events_raw
), lags AS (
    SELECT table_name, (min(stamp) AT TIME ZONE 'UTC')::DATE AS arrival_date,
           epoch_us(min(stamp)) - epoch_us(changed_at) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::INTEGER AS lag
    FROM versions
    WHERE id IS NOT NULL AND changed_at IS NOT NULL
    GROUP BY table_name, id, changed_at
)
SELECT table_name, arrival_date, count(*) AS changes, count(*) FILTER (lag > 7200) AS late_changes,
       list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS median_lag,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY table_name, arrival_date
