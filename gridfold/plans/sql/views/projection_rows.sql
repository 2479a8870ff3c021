-- The rounded zonal means of the climate model runs.
SELECT zone_type, model, scenario, member, variable, name, date, round_even(avg(value) * 1000, 0) / 1000 AS value, id
FROM run_cells JOIN held_cells USING (grid_id, cx, cy) JOIN zones USING (zone_type, id)
WHERE value IS NOT NULL
GROUP BY ALL
