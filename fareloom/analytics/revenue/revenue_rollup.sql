SELECT CASE grouping(country, city_id, year, quarter)
           WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'city' WHEN 7 THEN 'country'
           ELSE 'total'
       END AS level,
       country, city_id, year, quarter, count(*) AS trips,
       ifnull(sum(successful_payment_amount), 0) AS gross_revenue,
       ifnull(sum(successful_payment_fee), 0) AS fees,
       ifnull(sum(net_revenue), 0) AS net_revenue
FROM fct_trips LEFT JOIN dim_city USING (city_id) LEFT JOIN dim_date USING (date_key)
GROUP BY ROLLUP (country, city_id, year, quarter)
