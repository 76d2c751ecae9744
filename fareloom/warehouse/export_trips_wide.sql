SELECT trip_id, ifnull(strftime(trip_date, '%Y-%m'), 'unknown') AS trip_month,
       t.rider_id, t.driver_id, t.city_id, trip_status, corporate_trip_flag, net_revenue,
       city_name, country, driver_status, rating, driver_lifetime_trips,
       referral_code, rider_lifetime_value, day_name, is_weekend
FROM dated_trips t
LEFT JOIN dim_city USING (city_id)
LEFT JOIN dim_driver USING (driver_id)
LEFT JOIN dim_rider USING (rider_id)
LEFT JOIN dim_date USING (date_key)
