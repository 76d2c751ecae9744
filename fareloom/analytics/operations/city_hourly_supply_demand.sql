WITH supply AS (
    SELECT city_id, to_timestamp(hour * 3600) AS hour_start, count(DISTINCT driver_id) AS drivers,
           sum(least(until, (hour + 1) * 3600000000) - greatest(since, hour * 3600000000)) / 1e6
               AS seconds
    FROM online_periods JOIN stg_drivers USING (driver_id),
         unnest(generate_series(since // 3600000000 - 1, until // 3600000000)) hours(hour)
    WHERE since < (hour + 1) * 3600000000 AND hour * 3600000000 < until
    GROUP BY ALL
), demand AS (
    SELECT city_id,
           date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) AS trips, count(*) FILTER (trip_status = 'cancelled') AS cancelled
    FROM stg_trips
    WHERE requested_at IS NOT NULL
    GROUP BY ALL
)
SELECT city_id, hour_start, ifnull(trips, 0) AS requests, ifnull(cancelled, 0) AS cancelled_trips,
       ifnull(drivers, 0) AS online_drivers, ifnull(seconds, 0) AS online_seconds,
       3600 * requests / seconds AS requests_per_online_hour
FROM supply FULL JOIN demand USING (city_id, hour_start)
WHERE city_id IS NOT NULL
