-- In microseconds since the epoch, the end excluded.
SELECT driver_id, epoch_us(event_timestamp) AS since,
       least(epoch_us(next_at), since + 12 * 3600000000) AS until
FROM (
    SELECT *, lead(event_timestamp) OVER (PARTITION BY driver_id ORDER BY event_timestamp) next_at
    FROM availability_events
)
WHERE driver_status = 'online'
