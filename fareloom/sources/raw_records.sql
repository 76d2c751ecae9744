-- Every raw row of every table, as its id, its stamp and a JSON record.
SELECT 'cities_raw' AS table_name, city_id AS id, _airbyte_extracted_at AS stamp,
       to_json(r) AS record
FROM cities_raw r
UNION ALL
SELECT 'drivers_raw', driver_id, _airbyte_extracted_at, to_json(r)
FROM drivers_raw r
UNION ALL
SELECT 'driver_status_events_raw', event_id, _airbyte_extracted_at, to_json(r)
FROM driver_status_events_raw r
UNION ALL
SELECT 'riders_raw', rider_id, _airbyte_extracted_at, to_json(r)
FROM riders_raw r
UNION ALL
SELECT 'trips_raw', trip_id, _airbyte_extracted_at, to_json(r)
FROM trips_raw r
UNION ALL
SELECT 'payments_raw', payment_id, _airbyte_extracted_at, to_json(r)
FROM payments_raw r
