SELECT DISTINCT ON (event_id)
    event_id, driver_id, lower(trim(status, $white_space)) AS driver_status, event_timestamp,
    _airbyte_extracted_at AS ingested_at
FROM driver_status_events_raw
WHERE event_id IS NOT NULL
ORDER BY ingested_at DESC
