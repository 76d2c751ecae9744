SELECT * FROM int_riders
