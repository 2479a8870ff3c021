-- The area-weighted zonal means of the bands that have a usable value in the zone.
SELECT zone_type, id, scene_id, product, ts, variable,
       sum(weight) AS weight, sum(weight * value) / sum(weight) AS value
FROM usable_values JOIN cell_shares USING (grid_id, cx, cy)
GROUP BY ALL
