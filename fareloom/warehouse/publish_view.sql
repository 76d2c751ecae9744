SELECT *
FROM (VALUES
    ('stg_cities',
     (SELECT count(*) FROM stg_cities_before_20250301),
     (SELECT count(*) FROM stg_cities)),
    ('stg_drivers',
     (SELECT count(*) FROM stg_drivers_before_20250301),
     (SELECT count(*) FROM stg_drivers)),
    ('stg_driver_status_events',
     (SELECT count(*) FROM stg_driver_status_events_before_20250301),
     (SELECT count(*) FROM stg_driver_status_events)),
    ('stg_riders',
     (SELECT count(*) FROM stg_riders_before_20250301),
     (SELECT count(*) FROM stg_riders)),
    ('stg_trips',
     (SELECT count(*) FROM stg_trips_before_20250301),
     (SELECT count(*) FROM stg_trips)),
    ('stg_payments',
     (SELECT count(*) FROM stg_payments_before_20250301),
     (SELECT count(*) FROM stg_payments)),
    ('int_payments',
     (SELECT count(*) FROM int_payments_before_20250301),
     (SELECT count(*) FROM int_payments)),
    ('int_trips',
     (SELECT count(*) FROM int_trips_before_20250301),
     (SELECT count(*) FROM int_trips)),
    ('int_drivers',
     (SELECT count(*) FROM int_drivers_before_20250301),
     (SELECT count(*) FROM int_drivers)),
    ('int_riders',
     (SELECT count(*) FROM int_riders_before_20250301),
     (SELECT count(*) FROM int_riders))
) counted(relation, rows_before, rows_after)
