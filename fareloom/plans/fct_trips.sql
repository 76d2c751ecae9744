SELECT $fact_columns
FROM (
    SELECT *, strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT AS date_key
    FROM int_trips
)
