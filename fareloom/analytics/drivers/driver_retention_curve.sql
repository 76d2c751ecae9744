WITH careers AS (
    SELECT d.city_id, ((max(trip_date) - min(trip_date)) // 7)::INTEGER AS tenure_weeks,
           DATE '2025-04-01' - max(trip_date) > 30 AS has_left
    FROM dated_trips JOIN stg_drivers d USING (driver_id)
    WHERE completed AND trip_date < DATE '2025-04-01'
    GROUP BY driver_id, d.city_id
), tenures AS (
    SELECT city_id, tenure_weeks,
           (SELECT count(*) FROM careers o
            WHERE o.city_id IS NOT DISTINCT FROM c.city_id AND o.tenure_weeks >= c.tenure_weeks)
               AS at_risk,
           count(*) FILTER (has_left) AS left_drivers,
           count(*) FILTER (NOT has_left) AS censored_drivers
    FROM careers c
    GROUP BY city_id, tenure_weeks
)
SELECT *,
       product(1 - left_drivers / at_risk) OVER (PARTITION BY city_id ORDER BY tenure_weeks)
           AS survival
FROM tenures
