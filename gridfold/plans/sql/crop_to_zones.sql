WITH box AS (
    SELECT min(point[1]) AS west, max(point[1]) AS east, min(point[2]) AS south, max(point[2]) AS north
    FROM (SELECT unnest(points) AS point FROM zone_rings WHERE zone_type = 'blm')
)
SELECT path, layer_name, grid_id, variable, date, cx, cy, value
FROM readings JOIN grids USING (grid_id), box
WHERE west IS NOT NULL AND cx BETWEEN 0 AND nx - 1 AND cy BETWEEN 0 AND ny - 1
  AND least(x0 + (cx + 1) * dx, east) > greatest(x0 + cx * dx, west)
  AND least(y0 - cy * dy, north) > greatest(y0 - (cy + 1) * dy, south)
