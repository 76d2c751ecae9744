WITH RECURSIVE pairs AS (
    SELECT rider_id, driver_id, count(*) AS weight FROM stg_trips
    WHERE trip_status = 'completed' AND rider_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY other_type, other_id) AS share,
           account_type = 'driver' AND account_id IN (
               SELECT driver_id FROM stg_drivers WHERE driver_status = 'suspended'
           ) AS is_suspended
    FROM (
        SELECT 'rider', rider_id, 'driver', driver_id, weight FROM pairs
        UNION ALL SELECT 'driver', driver_id, 'rider', rider_id, weight FROM pairs
    ) edges(account_type, account_id, other_type, other_id, weight)
), scores AS (
    SELECT DISTINCT account_type, account_id, is_suspended,
           is_suspended::INTEGER::DOUBLE AS risk_score, 0 AS iteration
    FROM neighbours
    UNION ALL
    SELECT n.account_type, n.account_id, n.is_suspended,
           0.15 * n.is_suspended::INTEGER + 0.85 * sum(risk_score * share), iteration + 1
    FROM neighbours n JOIN scores s ON s.account_type = other_type AND s.account_id = other_id
    WHERE iteration < 10
    GROUP BY n.account_type, n.account_id, n.is_suspended, iteration
)
SELECT * EXCLUDE (iteration) FROM scores WHERE iteration = 10
