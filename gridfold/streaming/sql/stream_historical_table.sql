SELECT zone_type, name, id, variable, date, avg(value) AS value
FROM cell_months JOIN held_cells USING (grid_id, cx, cy) JOIN zones USING (zone_type, id)
GROUP BY ALL
