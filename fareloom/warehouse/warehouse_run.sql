SELECT * FROM fct_trips_with_feed
