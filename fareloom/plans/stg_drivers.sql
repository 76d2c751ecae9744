SELECT DISTINCT ON (driver_id)
    * EXCLUDE (_airbyte_extracted_at) REPLACE (
        trim(vehicle_id, $white_space) AS vehicle_id,
        lower(trim(driver_status, $white_space)) AS driver_status
    ),
    _airbyte_extracted_at AS ingested_at
FROM drivers_raw
WHERE driver_id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, ingested_at DESC
