SELECT city_id, time_bucket(INTERVAL 15 MINUTE, requested_at, 'UTC') AS window_start,
       count(DISTINCT trip_id) AS requests, count(DISTINCT rider_id) AS riders,
       max(surge_multiplier) AS max_surge
FROM trips_raw
WHERE epoch_us(_airbyte_extracted_at) - epoch_us(requested_at) BETWEEN 0 AND 86400000000
  AND trip_id IS NOT NULL AND city_id IS NOT NULL
GROUP BY ALL
