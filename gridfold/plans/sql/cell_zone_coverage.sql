SELECT grid_id, zone_type, id, cx, cy, weight FROM cell_shares SEMI JOIN rated_pixels USING (grid_id, cx, cy)
