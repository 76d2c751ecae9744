WITH active AS (
    SELECT DISTINCT rider_id, trip_month
    FROM dated_trips SEMI JOIN dim_date USING (date_key)
    WHERE completed AND rider_id IS NOT NULL
), states AS (
    SELECT trip_month,
           CASE WHEN is_active IS NULL THEN 'lapsed'
                WHEN was_active THEN 'retained'
                WHEN trip_month = min(trip_month) OVER (PARTITION BY rider_id) THEN 'new'
                ELSE 'returned'
           END AS state
    FROM (SELECT *, true AS is_active FROM active)
    FULL JOIN (
        SELECT rider_id, (trip_month + INTERVAL 1 MONTH)::DATE AS trip_month, true AS was_active
        FROM active
    ) USING (rider_id, trip_month)
)
SELECT activity_month, count(*) FILTER (state <> 'lapsed') AS active_riders,
       count(*) FILTER (state = 'new') AS new_riders,
       count(*) FILTER (state = 'retained') AS retained_riders,
       count(*) FILTER (state = 'returned') AS returned_riders,
       count(*) FILTER (state = 'lapsed') AS lapsed_riders
FROM (
    SELECT unnest(generate_series(min(trip_month), max(trip_month), INTERVAL 1 MONTH))::DATE
    FROM active
) months(activity_month)
LEFT JOIN states ON trip_month = activity_month
GROUP BY activity_month
