SELECT table_name, column_name, data_type,
       count(record) AS row_count,
       count(record) - count(record ->> column_name) AS null_count,
       count(*) FILTER (data_type = 'string' AND trim(record ->> column_name, $white_space) = '')
           AS blank_count
FROM $declared_columns LEFT JOIN raw_records USING (table_name)
GROUP BY ALL
