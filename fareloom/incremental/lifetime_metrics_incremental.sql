WITH facts AS (
    SELECT 1 AS load_number, * FROM fct_trips_before_20250301
    UNION ALL SELECT 2, * FROM fct_trips_before_20250325
    UNION ALL SELECT 3, * FROM fct_trips
), totals AS (
    SELECT load_number, account_type, account_id, count(*) AS trips, sum(net_revenue) AS revenue
    FROM (
        SELECT *, unnest(['rider', 'driver']) AS account_type,
               unnest([rider_id, driver_id]) AS account_id
        FROM facts
    )
    WHERE trip_status = 'completed' AND account_id IS NOT NULL
    GROUP BY ALL
), every_load AS (
    SELECT load_number, account_type, account_id,
           ifnull(trips, 0) AS completed_trips, ifnull(revenue, 0) AS net_revenue
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS load_number, account_type, account_id FROM totals)
    LEFT JOIN totals USING (load_number, account_type, account_id)
)
SELECT * FROM every_load
WINDOW loads AS (PARTITION BY account_type, account_id ORDER BY load_number)
QUALIFY completed_trips <> lag(completed_trips, 1, 0) OVER loads
     OR net_revenue <> lag(net_revenue, 1, 0) OVER loads
