SELECT 'stg_drivers' AS relation, 'driver_status' AS column_name, driver_id AS record_id
FROM stg_drivers WHERE driver_status IS NULL
UNION ALL SELECT 'stg_driver_status_events', 'driver_id', event_id
FROM stg_driver_status_events WHERE driver_id IS NULL
UNION ALL SELECT 'stg_trips', 'rider_id', trip_id
FROM stg_trips WHERE rider_id IS NULL
UNION ALL SELECT 'stg_trips', 'driver_id', trip_id
FROM stg_trips WHERE driver_id IS NULL
UNION ALL SELECT 'stg_trips', 'city_id', trip_id
FROM stg_trips WHERE city_id IS NULL
UNION ALL SELECT 'stg_trips', 'trip_status', trip_id
FROM stg_trips WHERE trip_status IS NULL
UNION ALL SELECT 'stg_payments', 'trip_id', payment_id
FROM stg_payments WHERE trip_id IS NULL
UNION ALL SELECT 'stg_payments', 'payment_status', payment_id
FROM stg_payments WHERE payment_status IS NULL
