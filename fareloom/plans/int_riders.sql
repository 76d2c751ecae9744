SELECT rider_id, referral_code, signup_date,
       (SELECT ifnull(sum(net_revenue), 0) FROM int_trips t
        WHERE t.rider_id = r.rider_id AND trip_status = 'completed') AS rider_lifetime_value
FROM stg_riders r
