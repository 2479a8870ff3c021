WITH pools AS (
    SELECT zone_type, name, list(id ORDER BY id) AS ids FROM zones WHERE name IS NOT NULL GROUP BY ALL
), means AS (
    SELECT zone_type, name, variable, date, avg(value) AS value
    FROM (SELECT DISTINCT zone_type, name, grid_id, cx, cy FROM held_cells JOIN zones USING (zone_type, id))
    JOIN cell_months USING (grid_id, cx, cy)
    GROUP BY ALL
)
SELECT zone_type, name, ids, variable, date, value
FROM (SELECT * FROM pools, (SELECT DISTINCT variable, date FROM cell_months))
LEFT JOIN means USING (zone_type, name, variable, date)
