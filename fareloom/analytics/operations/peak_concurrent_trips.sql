WITH pieces AS (
    SELECT city_id, day, trip_id, greatest(since, day * 86400000000) AS since, until
    FROM ride_periods p,
         unnest(generate_series(since // 86400000000 - 1, until // 86400000000)) days(day)
    WHERE p.since < (day + 1) * 86400000000 AND day * 86400000000 < p.until
), crowds AS (
    SELECT a.city_id, a.day, a.trip_id, a.since, count(*) AS under_way
    FROM pieces a JOIN pieces b
        ON b.city_id = a.city_id AND b.day = a.day AND b.since <= a.since AND a.since < b.until
    GROUP BY ALL
)
SELECT city_id, DATE '1970-01-01' + day::INTEGER AS ride_date, count(*) AS rides,
       max(under_way) AS peak_rides,
       make_timestamp(first(since ORDER BY under_way DESC, since)) AT TIME ZONE 'UTC' AS peak_at
FROM crowds
GROUP BY city_id, day
