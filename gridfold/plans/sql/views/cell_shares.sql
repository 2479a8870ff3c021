-- Each cell's share in a zone, by Green's theorem: within the cell's width, integrate along every edge its
-- height above the cell's south border, held between 0 and 1.
WITH relative AS (
    SELECT zone_type, id, polygon, ring, grid_id, cx, cy,
           (x1 - x0) / dx - cx AS u1, cy + 1 - (y0 - y1) / dy AS v1,
           (x2 - x0) / dx - cx AS u2, cy + 1 - (y0 - y2) / dy AS v2
    FROM ring_cells JOIN ring_edges USING (zone_type, id, polygon, ring)
), clipped AS (
    SELECT *, least(greatest(u1, 0), 1) AS a, least(greatest(u2, 0), 1) AS b,
           v1 + (a - u1) / (u2 - u1) * (v2 - v1) AS va, v1 + (b - u1) / (u2 - u1) * (v2 - v1) AS vb,
           least(va, vb) AS low, greatest(va, vb) AS high
    FROM relative
    WHERE u1 <> u2 AND greatest(u1, u2) > 0 AND least(u1, u2) < 1
), ring_shares AS (
    SELECT zone_type, id, polygon, ring, grid_id, cx, cy,
           abs(sum((b - a) * CASE
               WHEN high <= 0 THEN 0
               WHEN low >= 1 THEN 1
               WHEN low >= 0 AND high <= 1 THEN (low + high) / 2
               ELSE ((least(high, 1) ^ 2 - greatest(low, 0) ^ 2) / 2 + greatest(high - 1, 0)) / (high - low)
           END)) AS share
    FROM clipped
    GROUP BY ALL
)
SELECT zone_type, id, grid_id, cx, cy, least(sum(if(ring = 1, share, -share)), 1) AS weight
FROM ring_shares
GROUP BY ALL
HAVING weight > 1e-9
