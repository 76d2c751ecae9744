SELECT DISTINCT trip_id, dropoff_at AS dropped_off_at, dropoff_at + INTERVAL 1 HOUR AS due_at
FROM trips_raw t
WHERE epoch_us(_airbyte_extracted_at) - epoch_us(dropoff_at) BETWEEN 0 AND 86400000000
  AND trip_id IS NOT NULL
  AND lower(trim(status, $white_space)) = 'completed'
  AND lower(trim(payment_method, $white_space)) IN ('card', 'wallet')
  AND NOT EXISTS (
      SELECT * FROM payments_raw p
      WHERE p.trip_id = t.trip_id AND payment_id IS NOT NULL
        AND lower(trim(payment_status, $white_space)) = 'success'
        AND epoch_us(p._airbyte_extracted_at) - epoch_us(p.created_at) BETWEEN 0 AND 86400000000
        AND abs(epoch_us(p.created_at) - epoch_us(dropoff_at)) <= 3600000000
  )
