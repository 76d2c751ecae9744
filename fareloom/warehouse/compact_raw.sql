SELECT table_name, count(stamp) AS input_rows, count(stamp) - count(id) AS keyless_rows,
       count(id) - count(DISTINCT record) FILTER (id IS NOT NULL) AS copy_rows,
       count(DISTINCT record) FILTER (id IS NOT NULL) - count(DISTINCT id) AS superseded_rows,
       count(DISTINCT id) AS kept_rows
FROM $declared_columns LEFT JOIN raw_records USING (table_name)
WHERE is_key
GROUP BY table_name
