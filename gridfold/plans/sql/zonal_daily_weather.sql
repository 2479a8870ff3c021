SELECT zone_type, id, variable, date,
       count(*) AS readings, avg(value) AS value, min(value) AS lowest, max(value) AS highest
FROM readings JOIN held_cells USING (grid_id, cx, cy)
WHERE value IS NOT NULL
GROUP BY ALL
