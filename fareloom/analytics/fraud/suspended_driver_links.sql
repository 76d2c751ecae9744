WITH RECURSIVE held AS (
    SELECT DISTINCT driver_id, nullif(trim(vehicle_id, $white_space), '') AS vehicle
    FROM drivers_raw WHERE driver_id IS NOT NULL
), reached(driver_id, hops, origin) USING KEY (driver_id) AS (
    SELECT driver_id, 0, driver_id FROM stg_drivers WHERE driver_status = 'suspended'
    UNION ALL
    SELECT b.driver_id, min(hops) + 1, min(origin)
    FROM reached r JOIN held a ON a.driver_id = r.driver_id JOIN held b ON b.vehicle = a.vehicle
    WHERE b.driver_id NOT IN (SELECT driver_id FROM recurring.reached)
    GROUP BY b.driver_id
)
SELECT driver_id, driver_status, hops, origin AS suspended_driver_id
FROM reached JOIN stg_drivers USING (driver_id)
