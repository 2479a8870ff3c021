WITH near_columns AS (
    SELECT *, unnest(range(floor((west - x0) / dx)::INTEGER - 1, ceil((east - x0) / dx)::INTEGER + 1)) AS to_cx
    FROM placed_pixels JOIN grids ON grids.grid_id = 'fine'
    WHERE product = 'myd13'
), near_cells AS (
    SELECT *, unnest(range(floor((y0 - north) / dy)::INTEGER - 1, ceil((y0 - south) / dy)::INTEGER + 1)) AS to_cy
    FROM near_columns
    WHERE to_cx BETWEEN 0 AND nx - 1 AND x0 + (to_cx + 0.5) * dx >= west AND x0 + (to_cx + 0.5) * dx < east
)
SELECT scene_id, to_cx::INTEGER AS cx, to_cy::INTEGER AS cy,
       if(passes AND NOT isnan(ndvi), ndvi, NULL) AS ndvi, if(passes AND NOT isnan(evi), evi, NULL) AS evi
FROM near_cells
WHERE to_cy BETWEEN 0 AND ny - 1 AND y0 - (to_cy + 0.5) * dy >= south AND y0 - (to_cy + 0.5) * dy < north
