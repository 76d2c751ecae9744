SELECT trip_id, t.driver_id, h.driver_status AS account_status, h.rating,
       e.driver_status AS availability, e.event_timestamp AS availability_at,
       ifnull(account_status = 'active' AND availability = 'online', false) AS eligible
FROM (SELECT * FROM stg_trips WHERE driver_id IS NOT NULL AND requested_at IS NOT NULL) t
ASOF LEFT JOIN driver_history h ON t.driver_id = h.driver_id AND requested_at >= valid_from
ASOF LEFT JOIN availability_events e
    ON t.driver_id = e.driver_id AND requested_at >= event_timestamp
