-- In microseconds since the epoch, the end excluded.
SELECT trip_id, driver_id, city_id,
       epoch_us(picked_up_at) AS since, epoch_us(dropped_off_at) AS until
FROM stg_trips
WHERE trip_status = 'completed' AND picked_up_at < dropped_off_at
