SELECT * FROM (
    SELECT rider_id,
           greatest(
               signup_date,
               (SELECT max(requested_at AT TIME ZONE 'UTC')::DATE FROM trips_raw t
                WHERE t.rider_id = r.rider_id)
           ) AS last_active_date,
           (SELECT count(*) FROM riders_raw v WHERE v.rider_id = r.rider_id) AS rider_rows_deleted,
           (SELECT count(*) FROM trips_raw t WHERE t.rider_id = r.rider_id) AS trip_rows_unlinked,
           (SELECT ifnull(sum(net_revenue), 0) FROM fct_trips t
            WHERE t.rider_id = r.rider_id) AS net_revenue_unlinked
    FROM stg_riders r
)
WHERE last_active_date < DATE '2024-04-01'
