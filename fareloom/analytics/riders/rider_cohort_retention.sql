WITH members AS (
    SELECT rider_id, date_trunc('month', signup_date)::DATE AS cohort_month
    FROM dim_rider WHERE signup_date IS NOT NULL
), rides AS (
    SELECT *, date_diff('month', cohort_month, trip_month) AS month_offset
    FROM dated_trips JOIN members USING (rider_id)
    WHERE completed AND trip_month >= cohort_month
), grid AS (
    SELECT m.cohort_month, count(DISTINCT rider_id) AS cohort_size,
           unnest(generate_series(0, ifnull(max(month_offset), 0)))::INTEGER AS month_offset
    FROM members m LEFT JOIN rides USING (rider_id)
    GROUP BY m.cohort_month
)
SELECT cohort_month, month_offset, cohort_size, count(DISTINCT rider_id) AS active_riders,
       active_riders / cohort_size AS retention,
       ifnull(sum(rides.net_revenue), 0) AS net_revenue,
       ifnull(sum(sum(rides.net_revenue)) OVER (PARTITION BY cohort_month ORDER BY month_offset), 0)
           AS cumulative_net_revenue
FROM grid LEFT JOIN rides USING (cohort_month, month_offset)
GROUP BY cohort_month, month_offset, cohort_size
