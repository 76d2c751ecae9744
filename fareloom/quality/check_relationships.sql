SELECT *
FROM (
    SELECT 'stg_payments' AS relation, 'trip_id' AS column_name, payment_id AS record_id,
           trip_id AS missing_value
    FROM stg_payments ANTI JOIN stg_trips USING (trip_id)
    UNION ALL SELECT 'stg_driver_status_events', 'driver_id', event_id, driver_id
    FROM stg_driver_status_events ANTI JOIN stg_drivers USING (driver_id)
    UNION ALL SELECT 'fct_trips', 'rider_id', trip_id, rider_id
    FROM fct_trips ANTI JOIN dim_rider USING (rider_id)
    UNION ALL SELECT 'fct_trips', 'driver_id', trip_id, driver_id
    FROM fct_trips ANTI JOIN dim_driver USING (driver_id)
    UNION ALL SELECT 'fct_trips', 'city_id', trip_id, city_id
    FROM fct_trips ANTI JOIN dim_city USING (city_id)
    UNION ALL SELECT 'fct_trips', 'date_key', trip_id, date_key
    FROM fct_trips ANTI JOIN dim_date USING (date_key)
)
WHERE missing_value IS NOT NULL
