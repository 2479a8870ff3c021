WITH moved AS (
    SELECT scene_id, product, cx, cy, floor(((west + east) / 2 - x0) / dx)::INTEGER AS to_cx,
           (ceil((y0 - (north + south) / 2) / dy) - 1)::INTEGER AS to_cy
    FROM placed_pixels JOIN grids ON grids.grid_id = 'coarse'
    WHERE product IN ('cover', 'npp') AND to_cx BETWEEN 0 AND nx - 1 AND to_cy BETWEEN 0 AND ny - 1
)
SELECT scene_id, to_cx AS cx, to_cy AS cy, variable, count(value) AS pixels, avg(value) AS value
FROM moved JOIN product_bands USING (product) LEFT JOIN usable_values USING (scene_id, cx, cy, variable)
GROUP BY scene_id, to_cx, to_cy, variable
