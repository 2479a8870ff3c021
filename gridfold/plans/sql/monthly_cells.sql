SELECT grid_id, variable, date, strftime(date, 'ym_%Y%m') AS layer_label, cx, cy, readings, value
FROM cell_months
