SELECT relation,
       CASE relation[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts'
       END AS layer,
       if(layer = 'marts', 'table', 'view') AS materialization,
       row_count, control_total::DECIMAL(38, 9) AS control_total
FROM (
    SELECT 'stg_cities', count(*), NULL FROM stg_cities
    UNION ALL
    SELECT 'stg_drivers', count(*), NULL FROM stg_drivers
    UNION ALL
    SELECT 'stg_driver_status_events', count(*), NULL FROM stg_driver_status_events
    UNION ALL
    SELECT 'stg_riders', count(*), NULL FROM stg_riders
    UNION ALL
    SELECT 'stg_trips', count(*), NULL FROM stg_trips
    UNION ALL
    SELECT 'stg_payments', count(*), NULL FROM stg_payments
    UNION ALL
    SELECT 'int_payments', count(*), ifnull(sum(successful_payment_amount), 0) FROM int_payments
    UNION ALL
    SELECT 'int_trips', count(*), ifnull(sum(net_revenue), 0) FROM int_trips
    UNION ALL
    SELECT 'int_drivers', count(*), ifnull(sum(driver_lifetime_trips), 0) FROM int_drivers
    UNION ALL
    SELECT 'int_riders', count(*), ifnull(sum(rider_lifetime_value), 0) FROM int_riders
    UNION ALL
    SELECT 'dim_city', count(*), NULL FROM dim_city
    UNION ALL
    SELECT 'dim_driver', count(*), ifnull(sum(driver_lifetime_trips), 0) FROM dim_driver
    UNION ALL
    SELECT 'dim_rider', count(*), ifnull(sum(rider_lifetime_value), 0) FROM dim_rider
    UNION ALL
    SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL
    SELECT 'fct_trips', count(*), ifnull(sum(net_revenue), 0) FROM fct_trips
) counted(relation, row_count, control_total)
