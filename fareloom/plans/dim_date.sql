SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS date, year(d) AS year,
       quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
       week(d) AS week_of_year, day(d) AS day_of_month, dayofweek(d) + 1 AS day_of_week,
       dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM range(DATE '2021-01-01', DATE '2031-01-01', INTERVAL 1 DAY) days(d)
