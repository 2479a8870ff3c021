-- The cells whose centre is in a polygon's shell and in none of its holes, by casting a ray eastward.
WITH centres AS (
    SELECT *, x0 + (cx + 0.5) * dx AS x, y0 - (cy + 0.5) * dy AS y FROM ring_cells
), in_rings AS (
    SELECT zone_type, id, polygon, ring, grid_id, cx, cy
    FROM centres JOIN ring_edges USING (zone_type, id, polygon, ring)
    WHERE least(y1, y2) <= y AND y < greatest(y1, y2)
      AND sign(y2 - y1) * ((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) > 0
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT zone_type, id, grid_id, cx, cy
FROM in_rings
GROUP BY zone_type, id, polygon, grid_id, cx, cy
HAVING max(ring) = 1
