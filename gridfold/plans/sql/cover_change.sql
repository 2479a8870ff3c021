WITH pairs AS (
    SELECT later.scene_id, arg_max(earlier.scene_id, (earlier.ts, earlier.scene_id)) AS earlier_scene_id
    FROM scenes AS later JOIN scenes AS earlier USING (product, grid_id)
    WHERE product = 'cover' AND earlier.ts < later.ts
    GROUP BY ALL
), earlier_values AS (
    SELECT scene_id AS earlier_scene_id, cx, cy, variable, value AS earlier FROM usable_values
)
SELECT zone_type, id, scene_id, earlier_scene_id, variable, count(*) AS cells,
       avg(earlier) AS mean_before, avg(value) AS mean_after,
       count(*) FILTER (earlier - value >= 10) AS cells_lost, count(*) FILTER (value - earlier >= 10) AS cells_gained
FROM usable_values
JOIN pairs USING (scene_id)
JOIN earlier_values USING (earlier_scene_id, cx, cy, variable)
JOIN held_cells USING (grid_id, cx, cy)
GROUP BY ALL
