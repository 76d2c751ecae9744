WITH versions AS (
    SELECT DISTINCT * REPLACE (lower(trim(status, $white_space)) AS status),
           dense_rank() OVER (
               PARTITION BY trip_id ORDER BY updated_at NULLS FIRST, _airbyte_extracted_at
           ) AS turn
    FROM trips_raw
)
SELECT n.trip_id, n._airbyte_extracted_at AS extracted_at,
       concat_ws(
           ',',
           if(n.actual_fare IS DISTINCT FROM o.actual_fare, 'actual_fare_amount', NULL),
           if(n.city_id IS DISTINCT FROM o.city_id, 'city_id', NULL),
           if(n.driver_id IS DISTINCT FROM o.driver_id, 'driver_id', NULL),
           if(n.requested_at IS DISTINCT FROM o.requested_at, 'requested_at', NULL),
           if(n.rider_id IS DISTINCT FROM o.rider_id, 'rider_id', NULL),
           if(n.status IS DISTINCT FROM o.status, 'trip_status', NULL)
       ) AS changed_columns,
       ifnull(n.actual_fare, 0) - ifnull(o.actual_fare, 0) AS fare_change,
       date_diff('day', o.requested_at AT TIME ZONE 'UTC', extracted_at AT TIME ZONE 'UTC')::INTEGER
           AS days_after_request
FROM versions n JOIN versions o ON o.trip_id = n.trip_id AND o.turn + 1 = n.turn
WHERE o.status IN ('completed', 'cancelled') AND changed_columns <> ''
