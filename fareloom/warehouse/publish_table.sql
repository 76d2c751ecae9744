SELECT *
FROM (VALUES
    ('dim_city',
     (SELECT count(*) FROM dim_city_before_20250301),
     (SELECT count(*) FROM dim_city),
     (SELECT count(*) FROM (FROM dim_city INTERSECT FROM dim_city_before_20250301))),
    ('dim_driver',
     (SELECT count(*) FROM dim_driver_before_20250301),
     (SELECT count(*) FROM dim_driver),
     (SELECT count(*) FROM (FROM dim_driver INTERSECT FROM dim_driver_before_20250301))),
    ('dim_rider',
     (SELECT count(*) FROM dim_rider_before_20250301),
     (SELECT count(*) FROM dim_rider),
     (SELECT count(*) FROM (FROM dim_rider INTERSECT FROM dim_rider_before_20250301))),
    ('dim_date',
     (SELECT count(*) FROM dim_date_before_20250301),
     (SELECT count(*) FROM dim_date),
     (SELECT count(*) FROM (FROM dim_date INTERSECT FROM dim_date_before_20250301))),
    ('fct_trips',
     (SELECT count(*) FROM fct_trips_before_20250301),
     (SELECT count(*) FROM fct_trips),
     (SELECT count(*) FROM (FROM fct_trips INTERSECT FROM fct_trips_before_20250301)))
) counted(relation, rows_before, rows_after, rows_unchanged)
