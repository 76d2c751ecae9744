WITH loaded AS (
    SELECT table_name, (stamp AT TIME ZONE 'UTC')::DATE AS load_date, count(*) AS row_count
    FROM raw_records GROUP BY ALL
), days AS (
    SELECT table_name,
           unnest(generate_series(
               least(min(load_date), DATE '2025-03-31'),
               greatest(max(load_date), DATE '2025-03-31'),
               INTERVAL 1 DAY
           ))::DATE AS load_date
    FROM loaded GROUP BY table_name
), compared AS (
    SELECT table_name, load_date, ifnull(row_count, 0) AS loaded_rows,
           quantile_disc(loaded_rows, 0.5) OVER earlier AS usual_rows
    FROM days LEFT JOIN loaded USING (table_name, load_date)
    WINDOW earlier AS (
        PARTITION BY table_name, dayofweek(load_date) ORDER BY load_date
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 5
)
SELECT *, if(loaded_rows > usual_rows, 'high', 'low') AS direction
FROM compared
WHERE (loaded_rows > 2 * usual_rows OR 2 * loaded_rows < usual_rows)
  AND (loaded_rows - usual_rows) ** 2 > 25 * (usual_rows + 1)
