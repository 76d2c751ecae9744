SELECT trip_id, t.driver_id, requested_at, trim(t.vehicle_id, $white_space) AS vehicle_id,
       h.vehicle_id AS registered_vehicle_id
FROM stg_trips t JOIN driver_history h
    ON h.driver_id = t.driver_id
    AND valid_from <= requested_at AND (requested_at < valid_to OR is_current)
WHERE trip_status = 'completed'
  AND nullif(trim(t.vehicle_id, $white_space), '') <> nullif(h.vehicle_id, '')
