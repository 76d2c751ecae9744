SELECT source_table, field_name, count(column_name) > 0 AS declared, count(*) AS messages,
       count(*) - count(text) AS null_messages,
       min(emitted_at) AS first_seen, max(emitted_at) AS last_seen
FROM feed_fields
LEFT JOIN $declared_columns ON table_name = source_table AND column_name = field_name
GROUP BY source_table, field_name
