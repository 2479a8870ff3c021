SELECT grid_id, zone_type, id, cx, cy FROM held_cells WHERE grid_id IN ('weather', 'projection')
