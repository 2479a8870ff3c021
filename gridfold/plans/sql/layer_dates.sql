SELECT model, scenario, member, variable, date, grid_id, cx, cy, value FROM run_cells
