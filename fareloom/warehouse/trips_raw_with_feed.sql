-- Of versions that tie fully, only the one from the latest message is kept.
SELECT DISTINCT ON (trip_id, updated_at, _airbyte_extracted_at) * EXCLUDE (message_id)
FROM (
    FROM trips_raw
    UNION ALL BY NAME
    SELECT message_id, emitted_at AS _airbyte_extracted_at, unnest(from_json(record, '{
        "trip_id": "BIGINT", "rider_id": "BIGINT", "driver_id": "BIGINT", "city_id": "BIGINT",
        "vehicle_id": "TEXT", "status": "TEXT", "payment_method": "TEXT",
        "actual_fare": "DECIMAL(38,9)", "estimated_fare": "DECIMAL(38,9)",
        "surge_multiplier": "DECIMAL(38,9)", "is_corporate": "BOOLEAN",
        "requested_at": "TIMESTAMPTZ", "pickup_at": "TIMESTAMPTZ", "dropoff_at": "TIMESTAMPTZ",
        "created_at": "TIMESTAMPTZ", "updated_at": "TIMESTAMPTZ"
    }'))
    FROM land_raw NATURAL JOIN feed_messages
    WHERE outcome = 'landed' AND source_table = 'trips_raw'
)
ORDER BY message_id DESC NULLS LAST
