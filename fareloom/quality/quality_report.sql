WITH records AS (
    SELECT 'trips_raw' AS relation, to_json(r) AS record FROM trips_raw r
    UNION ALL SELECT 'payments_raw', to_json(r) FROM payments_raw r
    UNION ALL SELECT 'stg_cities', to_json(r) FROM stg_cities r
    UNION ALL SELECT 'stg_drivers', to_json(r) FROM stg_drivers r
    UNION ALL SELECT 'stg_driver_status_events', to_json(r) FROM stg_driver_status_events r
    UNION ALL SELECT 'stg_riders', to_json(r) FROM stg_riders r
    UNION ALL SELECT 'stg_trips', to_json(r) FROM stg_trips r
    UNION ALL SELECT 'stg_payments', to_json(r) FROM stg_payments r
    UNION ALL SELECT 'int_payments', to_json(r) FROM int_payments r
    UNION ALL SELECT 'int_trips', to_json(r) FROM int_trips r
    UNION ALL SELECT 'int_drivers', to_json(r) FROM int_drivers r
    UNION ALL SELECT 'int_riders', to_json(r) FROM int_riders r
    UNION ALL SELECT 'dim_city', to_json(r) FROM dim_city r
    UNION ALL SELECT 'dim_driver', to_json(r) FROM dim_driver r
    UNION ALL SELECT 'dim_rider', to_json(r) FROM dim_rider r
    UNION ALL SELECT 'dim_date', to_json(r) FROM dim_date r
    UNION ALL SELECT 'fct_trips', to_json(r) FROM fct_trips r
), primary_keys(relation, column_name) AS (
    VALUES ('trips_raw', 'trip_id'), ('payments_raw', 'payment_id'),
           ('stg_cities', 'city_id'), ('stg_drivers', 'driver_id'), ('stg_riders', 'rider_id'),
           ('stg_driver_status_events', 'event_id'), ('stg_trips', 'trip_id'),
           ('stg_payments', 'payment_id'), ('int_payments', 'trip_id'), ('int_trips', 'trip_id'),
           ('int_drivers', 'driver_id'), ('int_riders', 'rider_id'), ('dim_city', 'city_id'),
           ('dim_driver', 'driver_id'), ('dim_rider', 'rider_id'), ('dim_date', 'date_key'),
           ('fct_trips', 'trip_id')
), links(relation, column_name, parent) AS (
    VALUES ('stg_driver_status_events', 'driver_id', 'stg_drivers'),
           ('stg_trips', 'rider_id', 'stg_riders'), ('stg_trips', 'driver_id', 'stg_drivers'),
           ('stg_trips', 'city_id', 'stg_cities'), ('stg_payments', 'trip_id', 'stg_trips'),
           ('int_payments', 'trip_id', 'stg_trips'), ('int_trips', 'trip_id', 'stg_trips'),
           ('int_trips', 'rider_id', 'stg_riders'), ('int_trips', 'driver_id', 'stg_drivers'),
           ('int_trips', 'city_id', 'stg_cities'), ('int_drivers', 'driver_id', 'stg_drivers'),
           ('int_riders', 'rider_id', 'stg_riders'), ('fct_trips', 'rider_id', 'dim_rider'),
           ('fct_trips', 'driver_id', 'dim_driver'), ('fct_trips', 'city_id', 'dim_city'),
           ('fct_trips', 'date_key', 'dim_date')
), code_lists(relation, column_name, codes, is_required) AS (
    VALUES ('stg_drivers', 'driver_status', ['active', 'inactive', 'suspended'], true),
           ('stg_trips', 'trip_status', ['cancelled', 'completed'], true),
           ('stg_trips', 'payment_method', ['card', 'cash', 'wallet'], false),
           ('stg_payments', 'payment_status', ['failed', 'success'], true),
           ('stg_payments', 'payment_provider', ['paypal', 'stripe'], false)
), required AS (
    SELECT * FROM primary_keys
    UNION SELECT relation, column_name FROM links
    UNION SELECT relation, column_name FROM code_lists WHERE is_required
    UNION SELECT 'int_drivers', 'driver_lifetime_trips'
    UNION SELECT 'int_riders', 'rider_lifetime_value'
    UNION SELECT 'int_payments', unnest([
        'payment_count', 'successful_payment_count', 'successful_payment_amount',
        'successful_payment_fee', 'failed_payment_count', 'multiple_payment_attempts_flag',
        'duplicate_successful_payment_flag'])
    UNION SELECT 'int_trips', unnest([
        'corporate_trip_flag', 'net_revenue', 'multiple_payment_attempts_flag',
        'duplicate_successful_payment_flag', 'failed_payment_on_completed_trip',
        'extreme_surge_flag'])
), cells AS (
    SELECT relation, column_name, record ->> column_name AS cell
    FROM (SELECT * FROM required UNION SELECT relation, column_name FROM code_lists)
    JOIN records USING (relation)
), checks AS (
    SELECT *, 'not_null' AS check_name FROM required
    UNION ALL SELECT *, 'unique' FROM primary_keys
    UNION ALL SELECT relation, column_name, 'accepted_values' FROM code_lists
    UNION ALL SELECT relation, column_name, 'relationships' FROM links
), violations AS (
    SELECT relation, column_name, 'not_null' AS check_name FROM cells WHERE cell IS NULL
    UNION ALL
    SELECT relation, column_name, 'unique' FROM cells
    GROUP BY relation, column_name, cell HAVING count(cell) > 1
    UNION ALL
    SELECT relation, column_name, 'accepted_values'
    FROM (SELECT DISTINCT * FROM cells) JOIN code_lists USING (relation, column_name)
    WHERE NOT list_contains(codes, cell)
    UNION ALL
    SELECT child.relation, child.column_name, 'relationships'
    FROM (SELECT * FROM cells JOIN links USING (relation, column_name)) child
    ANTI JOIN cells other
        ON other.relation = parent AND other.column_name = child.column_name
        AND other.cell = child.cell
    WHERE child.cell IS NOT NULL
)
SELECT CASE WHEN relation LIKE '%_raw' THEN 'raw' WHEN relation LIKE 'stg_%' THEN 'staging'
            WHEN relation LIKE 'int_%' THEN 'intermediate' ELSE 'marts'
       END AS layer,
       relation, column_name, check_name, count(violations.relation) AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM checks LEFT JOIN violations USING (relation, column_name, check_name)
GROUP BY relation, column_name, check_name
