SELECT scene_id, product, ts, grid_id, cx, cy, variable, value
FROM rated_pixels
JOIN product_bands USING (product)
LEFT JOIN usable_values USING (scene_id, product, ts, grid_id, cx, cy, variable)
