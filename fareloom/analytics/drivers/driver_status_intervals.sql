WITH starts AS (
    SELECT driver_id, event_timestamp AS started_at, driver_status
    FROM availability_events
    QUALIFY driver_status IS DISTINCT FROM
        lag(driver_status) OVER (PARTITION BY driver_id ORDER BY event_timestamp)
), runs AS (
    SELECT *, lead(started_at) OVER (PARTITION BY driver_id ORDER BY started_at) AS ended_at
    FROM starts
)
SELECT r.driver_id, started_at, ended_at, r.driver_status,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
       count(*) AS event_count
FROM availability_events e
ASOF JOIN runs r ON e.driver_id = r.driver_id AND event_timestamp >= started_at
GROUP BY ALL
