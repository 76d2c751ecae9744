SELECT referral_code, count(*) AS riders,
       count(*) FILTER (trips >= 1) AS riding_riders, count(*) FILTER (trips >= 2) AS repeat_riders,
       count(*) FILTER (early_trips > 0) AS activated_riders,
       sum(rider_lifetime_value) AS lifetime_value, avg(rider_lifetime_value) AS value_per_rider
FROM (
    SELECT r.*, count(*) FILTER (completed) AS trips,
           count(*) FILTER (completed AND trip_date - signup_date BETWEEN 0 AND 30) AS early_trips
    FROM dim_rider r LEFT JOIN dated_trips USING (rider_id)
    GROUP BY ALL
)
GROUP BY referral_code
