SELECT city_id, count(*) AS trips, sum(actual - quote) AS total_error,
       avg(abs(actual - quote) / quote) AS mean_relative_error,
       count(*) FILTER (5 * actual > 6 * quote) AS underquoted_trips,
       if(count(DISTINCT quote) > 1, regr_slope(actual, quote), NULL) AS slope,
       if(count(DISTINCT quote) > 1 AND count(DISTINCT actual) > 1, corr(actual, quote), NULL)
           AS correlation
FROM (SELECT *, actual_fare_amount AS actual, estimated_fare_amount AS quote FROM stg_trips)
WHERE trip_status = 'completed' AND actual IS NOT NULL AND quote > 0
GROUP BY city_id
