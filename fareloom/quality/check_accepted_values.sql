SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_drivers' AS relation, 'driver_status' AS column_name, driver_status AS bad_value
    FROM stg_drivers WHERE driver_status NOT IN ('active', 'inactive', 'suspended')
    UNION ALL SELECT 'stg_trips', 'trip_status', trip_status
    FROM stg_trips WHERE trip_status NOT IN ('cancelled', 'completed')
    UNION ALL SELECT 'stg_trips', 'payment_method', payment_method
    FROM stg_trips WHERE payment_method NOT IN ('card', 'cash', 'wallet')
    UNION ALL SELECT 'stg_payments', 'payment_status', payment_status
    FROM stg_payments WHERE payment_status NOT IN ('failed', 'success')
    UNION ALL SELECT 'stg_payments', 'payment_provider', payment_provider
    FROM stg_payments WHERE payment_provider NOT IN ('paypal', 'stripe')
)
GROUP BY ALL
