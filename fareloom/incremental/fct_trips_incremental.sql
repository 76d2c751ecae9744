SELECT *,
       CASE WHEN trip_id IN (
                SELECT trip_id FROM (FROM fct_trips EXCEPT FROM fct_trips_before_20250325)
            ) THEN 3
            WHEN trip_id IN (
                SELECT trip_id
                FROM (FROM fct_trips_before_20250325 EXCEPT FROM fct_trips_before_20250301)
            ) THEN 2
            ELSE 1
       END AS last_changed_load
FROM fct_trips
