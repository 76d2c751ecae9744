SELECT 'trips_raw' AS relation, 'trip_id' AS column_name, trip_id AS repeated_value,
       count(*) AS n_records
FROM trips_raw GROUP BY trip_id HAVING count(trip_id) > 1
UNION ALL
SELECT 'payments_raw', 'payment_id', payment_id, count(*)
FROM payments_raw GROUP BY payment_id HAVING count(payment_id) > 1
