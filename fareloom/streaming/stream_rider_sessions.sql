WITH requests AS (
    SELECT rider_id, trip_id, requested_at, lower(trim(status, $white_space)) AS status,
           epoch_us(requested_at) AS moment,
           moment - lag(moment) OVER (PARTITION BY rider_id ORDER BY requested_at) AS pause
    FROM trips_raw
    WHERE epoch_us(_airbyte_extracted_at) - epoch_us(requested_at) BETWEEN 0 AND 86400000000
      AND trip_id IS NOT NULL AND rider_id IS NOT NULL
)
SELECT rider_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(DISTINCT trip_id) AS requests,
       count(DISTINCT trip_id) FILTER (status = 'cancelled') AS cancelled_trips,
       count(DISTINCT trip_id) FILTER (status = 'completed') AS completed_trips
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000)
                  OVER (PARTITION BY rider_id ORDER BY requested_at) AS session_number
    FROM requests
)
GROUP BY rider_id, session_number
