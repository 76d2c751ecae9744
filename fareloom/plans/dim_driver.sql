SELECT * EXCLUDE (created_at, updated_at, ingested_at) FROM int_drivers
