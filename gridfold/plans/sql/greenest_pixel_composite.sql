SELECT grid_id, date_trunc('month', ts)::DATE AS date, cx, cy, count(*) OVER cell_month AS looks, scene_id,
       p.ndvi * 0.0001 AS ndvi, if(isnan(p.evi), NULL, p.evi * 0.0001) AS evi
FROM rated_pixels AS p
WHERE product IN ('mod13', 'myd13') AND passes AND NOT isnan(p.ndvi)
WINDOW cell_month AS (PARTITION BY grid_id, date_trunc('month', ts), cx, cy)
QUALIFY row_number() OVER (cell_month ORDER BY p.ndvi DESC, ts, product, scene_id) = 1
