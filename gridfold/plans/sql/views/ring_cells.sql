-- The cells of every grid in and around each ring's bounding box.
WITH boxes AS (
    SELECT zone_type, id, polygon, ring, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM ring_edges
    GROUP BY ALL
), box_columns AS (
    SELECT *, unnest(range(greatest(floor((west - x0) / dx) - 1, 0)::INTEGER,
                           least(ceil((east - x0) / dx) + 1, nx)::INTEGER))::INTEGER AS cx
    FROM boxes, grids
)
SELECT zone_type, id, polygon, ring, grid_id, x0, y0, dx, dy, cx,
       unnest(range(greatest(floor((y0 - north) / dy) - 1, 0)::INTEGER,
                    least(ceil((y0 - south) / dy) + 1, ny)::INTEGER))::INTEGER AS cy
FROM box_columns
