-- The top-level fields of each message.
SELECT message_id, source_table, emitted_at, field.key AS field_name, field.value AS text
FROM feed_messages, unnest(map_entries(record::JSON::MAP(VARCHAR, VARCHAR))) entries(field)
