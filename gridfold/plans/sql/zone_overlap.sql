WITH county_cells AS (
    SELECT id AS county_id, grid_id, cx, cy, count(*) OVER (PARTITION BY id) AS size
    FROM held_cells
    WHERE grid_id = 'fine' AND zone_type = 'county'
)
SELECT county_id, zone_type, id, count(*) AS shared_cells, count(*) / max(size) AS county_fraction
FROM county_cells JOIN held_cells USING (grid_id, cx, cy)
WHERE zone_type <> 'county'
GROUP BY ALL
