SELECT a.trip_id AS first_trip_id, b.trip_id AS second_trip_id, a.driver_id,
       (least(a.until, b.until) - greatest(a.since, b.since)) // 1000000 AS overlap_seconds,
       ifnull(a.city_id <> b.city_id, false) AS different_city
FROM ride_periods a JOIN ride_periods b
    ON a.driver_id = b.driver_id AND a.trip_id < b.trip_id
    AND a.since < b.until AND b.since < a.until
