SELECT trip_id, if(reasons = '', 'clean', 'quarantine') AS destination, reasons, net_revenue
FROM (
    SELECT *, concat_ws(
        ',',
        if(rider_id IN (SELECT rider_id FROM dim_rider), NULL, 'rider'),
        if(driver_id IN (SELECT driver_id FROM dim_driver), NULL, 'driver'),
        if(city_id IN (SELECT city_id FROM dim_city), NULL, 'city'),
        if(date_key IN (SELECT date_key FROM dim_date), NULL, 'date'),
        if(trip_status IN ('cancelled', 'completed'), NULL, 'status'),
        if(payment_method NOT IN ('card', 'cash', 'wallet'), 'method', NULL),
        if(corporate_trip_flag IS NULL, 'corporate', NULL),
        if(surge_multiplier IS NULL, 'surge', NULL)
    ) AS reasons
    FROM fct_trips
)
