WITH typed AS (
    SELECT message_id, text, is_key,
           CASE data_type
               WHEN 'string' THEN true
               WHEN 'boolean' THEN text IN ('true', 'false')
               WHEN 'bigint' THEN text ~ '[+-]?\d+' AND try_cast(text AS BIGINT) IS NOT NULL
               WHEN 'date' THEN text ~ '\d{4}-\d\d-\d\d' AND try_cast(text AS DATE) IS NOT NULL
               WHEN 'timestamp' THEN text ~ '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)'
                                     AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
               ELSE text ~ '[\d.eE+-]+' AND try_cast(text AS DECIMAL(38, 9)) IS NOT NULL
           END AS fits
    FROM feed_fields
    JOIN $declared_columns ON table_name = source_table AND column_name = field_name
    WHERE text IS NOT NULL AND column_name <> '_airbyte_extracted_at'
), judged AS (
    SELECT message_id, source_table, emitted_at,
           CASE WHEN source_table NOT IN (SELECT table_name FROM $declared_columns)
                    THEN 'unknown_table'
                WHEN record IS NULL THEN 'malformed'
                WHEN message_id IN (SELECT message_id FROM typed WHERE NOT fits) THEN 'bad_value'
                ELSE 'landed'
           END AS outcome
    FROM feed_messages
)
SELECT judged.*, if(outcome = 'landed', try_cast(text AS BIGINT), NULL) AS record_id
FROM judged LEFT JOIN (SELECT * FROM typed WHERE is_key) USING (message_id)
