WITH RECURSIVE links AS (
    SELECT rider_id, driver_id FROM dated_trips
    WHERE flagged AND rider_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
), neighbours AS (
    SELECT 'rider' AS account_type, rider_id AS account_id,
           'driver' AS other_type, driver_id AS other_id
    FROM links
    UNION ALL SELECT 'driver', driver_id, 'rider', rider_id FROM links
), reachable AS (
    SELECT 'driver' AS account_type, driver_id AS account_id, driver_id AS origin FROM links
    UNION
    SELECT other_type, other_id, origin
    FROM reachable JOIN neighbours USING (account_type, account_id)
), members AS (
    SELECT account_type, account_id, min(origin) AS ring_id FROM reachable GROUP BY ALL
)
SELECT members.*,
       count(*) FILTER (account_type = 'rider') OVER (PARTITION BY ring_id) AS ring_riders,
       count(*) FILTER (account_type = 'driver') OVER (PARTITION BY ring_id) AS ring_drivers,
       degree AS links
FROM members
JOIN (SELECT account_type, account_id, count(*) AS degree FROM neighbours GROUP BY ALL)
    USING (account_type, account_id)
