SELECT *,
       (SELECT count(*) FROM stg_trips t
        WHERE t.driver_id = d.driver_id AND trip_status = 'completed') AS driver_lifetime_trips
FROM stg_drivers d
