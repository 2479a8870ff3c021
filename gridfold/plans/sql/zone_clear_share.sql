SELECT zone_type, id, scene_id, product, ts, sum(weight) AS seen, sum(if(passes, weight, 0)) AS clear,
       clear / seen AS clear_fraction
FROM rated_pixels JOIN cell_shares USING (grid_id, cx, cy)
WHERE product IN ('mod16', 'mod17', 'mod13', 'myd13')
GROUP BY zone_type, id, scene_id, product, ts
