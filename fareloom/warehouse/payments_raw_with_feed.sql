-- Of versions that tie fully, only the one from the latest message is kept.
SELECT DISTINCT ON (payment_id, created_at, _airbyte_extracted_at) * EXCLUDE (message_id)
FROM (
    FROM payments_raw
    UNION ALL BY NAME
    SELECT message_id, emitted_at AS _airbyte_extracted_at, unnest(from_json(record, '{
        "payment_id": "BIGINT", "trip_id": "BIGINT", "amount": "DECIMAL(38,9)",
        "fee": "DECIMAL(38,9)", "currency": "TEXT", "payment_status": "TEXT",
        "payment_provider": "TEXT", "created_at": "TIMESTAMPTZ"
    }'))
    FROM land_raw NATURAL JOIN feed_messages
    WHERE outcome = 'landed' AND source_table = 'payments_raw'
)
ORDER BY message_id DESC NULLS LAST
