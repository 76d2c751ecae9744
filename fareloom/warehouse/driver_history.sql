WITH versions AS (
    SELECT DISTINCT ON (driver_id, updated_at)
        driver_id, city_id, trim(vehicle_id, $white_space) AS vehicle_id,
        lower(trim(driver_status, $white_space)) AS driver_status, rating, updated_at AS valid_from
    FROM drivers_raw
    WHERE driver_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY _airbyte_extracted_at DESC
), changes AS (
    SELECT *
    FROM (
        SELECT *, json_array(city_id, vehicle_id, driver_status, rating::TEXT) AS state
        FROM versions
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY driver_id ORDER BY valid_from)
)
SELECT driver_id, row_number() OVER history AS version_number,
       city_id, vehicle_id, driver_status, rating, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY driver_id ORDER BY valid_from)
