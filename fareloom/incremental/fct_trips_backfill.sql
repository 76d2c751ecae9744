WITH in_range AS (
    SELECT trip_id
    FROM (FROM fct_trips UNION ALL FROM fct_trips_before_20250301)
    WHERE date_key BETWEEN 20241001 AND 20241231
)
SELECT *, true AS restated FROM fct_trips SEMI JOIN in_range USING (trip_id)
UNION ALL
SELECT *, false FROM fct_trips_before_20250301 ANTI JOIN in_range USING (trip_id)
