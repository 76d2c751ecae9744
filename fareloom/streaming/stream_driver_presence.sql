SELECT DISTINCT ON (driver_id)
    driver_id, driver_status, event_id, event_timestamp AS reported_at,
    max(event_timestamp) FILTER (driver_status = 'online') OVER (PARTITION BY driver_id)
        AS last_online_at
FROM (SELECT *, lower(trim(status, $white_space)) AS driver_status FROM driver_status_events_raw)
WHERE COLUMNS(*) IS NOT NULL
ORDER BY event_timestamp DESC, event_id DESC, _airbyte_extracted_at DESC
