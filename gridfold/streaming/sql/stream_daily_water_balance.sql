WITH paired AS (
    SELECT grid_id, cx, cy, date,
           avg(value) FILTER (variable = 'pr') AS rain, avg(value) FILTER (variable = 'etr') AS demand
    FROM readings
    GROUP BY ALL
    HAVING rain IS NOT NULL AND demand IS NOT NULL
)
SELECT zone_type, id, date, count(*) AS cells, avg(rain) AS pr, avg(demand) AS etr, avg(rain - demand) AS balance
FROM paired JOIN held_cells USING (grid_id, cx, cy)
GROUP BY ALL
