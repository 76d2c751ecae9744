WITH trips AS (
    SELECT city_id, (dayofweek(trip_date) + 1)::INTEGER AS day_of_week,
           hour(requested_at AT TIME ZONE 'UTC')::INTEGER AS hour_of_day,
           if(completed AND requested_at <= picked_up_at,
              (epoch_us(picked_up_at) - epoch_us(requested_at)) // 1000000, NULL) AS wait,
           if(completed, trip_duration_minutes, NULL) AS ride
    FROM dated_trips
    WHERE requested_at IS NOT NULL
)
SELECT city_id, day_of_week, hour_of_day, count(*) AS requests,
       list(wait ORDER BY wait NULLS LAST)[(50 * count(wait) + 99) // 100] AS wait_p50,
       list(wait ORDER BY wait NULLS LAST)[(90 * count(wait) + 99) // 100] AS wait_p90,
       list(ride ORDER BY ride NULLS LAST)[(50 * count(ride) + 99) // 100] AS duration_p50,
       list(ride ORDER BY ride NULLS LAST)[(90 * count(ride) + 99) // 100] AS duration_p90
FROM trips
GROUP BY city_id, day_of_week, hour_of_day
