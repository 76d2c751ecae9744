SELECT DISTINCT ON (trip_id)
    trip_id, rider_id, driver_id, city_id, vehicle_id,
    lower(trim(status, $white_space)) AS trip_status,
    lower(trim(payment_method, $white_space)) AS payment_method,
    actual_fare AS actual_fare_amount, estimated_fare AS estimated_fare_amount, surge_multiplier,
    is_corporate AS is_corporate_trip,
    requested_at, pickup_at AS picked_up_at, dropoff_at AS dropped_off_at, created_at, updated_at,
    _airbyte_extracted_at AS ingested_at
FROM trips_raw
WHERE trip_id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, ingested_at DESC
