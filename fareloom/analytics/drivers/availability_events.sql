-- The one event that counts for each driver and instant.
SELECT DISTINCT ON (driver_id, event_timestamp) *
FROM stg_driver_status_events
WHERE driver_id IS NOT NULL AND driver_status IS NOT NULL AND event_timestamp IS NOT NULL
ORDER BY event_id DESC
