WITH as_text AS (
    SELECT trip_id::BIGINT AS trip_id, to_json(n) AS new_row, to_json(o) AS old_row
    FROM (SELECT COLUMNS(*)::TEXT FROM fct_trips) n
    JOIN (SELECT COLUMNS(*)::TEXT FROM fct_trips_before_20250301) o USING (trip_id)
), differences AS (
    SELECT trip_id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM as_text, unnest(json_keys(new_row)) names(name)
    WHERE (new_row ->> name) IS DISTINCT FROM (old_row ->> name)
    GROUP BY trip_id
)
SELECT n.trip_id, if(o.trip_id IS NULL, 'inserted', 'updated') AS change_type, changed_columns,
       o.date_key AS old_date_key, n.date_key AS new_date_key,
       n.net_revenue - ifnull(o.net_revenue, 0) AS net_revenue_change
FROM fct_trips n
LEFT JOIN fct_trips_before_20250301 o ON o.trip_id = n.trip_id
LEFT JOIN differences d ON d.trip_id = n.trip_id
WHERE o.trip_id IS NULL OR changed_columns IS NOT NULL
