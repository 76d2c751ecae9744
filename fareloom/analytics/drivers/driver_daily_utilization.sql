WITH online AS (
    SELECT driver_id, day, greatest(since, day * 86400000000) AS since,
           least(until, (day + 1) * 86400000000) AS until
    FROM online_periods p,
         unnest(generate_series(since // 86400000000 - 1, until // 86400000000)) days(day)
    WHERE p.since < (day + 1) * 86400000000 AND day * 86400000000 < p.until
), busy AS (
    -- The part of each ride that no earlier ride of the driver covers.
    SELECT driver_id, until,
           greatest(since, max(until) OVER (
               PARTITION BY driver_id ORDER BY since, trip_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) AS since
    FROM ride_periods
)
SELECT driver_id, DATE '1970-01-01' + day::INTEGER AS work_date,
       sum(until - since) / 1e6 AS online_seconds, ifnull(sum(shared), 0) / 1e6 AS busy_seconds,
       busy_seconds / online_seconds AS utilization
FROM (
    SELECT *, (
        SELECT sum(least(b.until, o.until) - greatest(b.since, o.since))
        FROM busy b
        WHERE b.driver_id = o.driver_id AND greatest(b.since, o.since) < least(b.until, o.until)
    ) AS shared
    FROM online o
)
GROUP BY driver_id, day
