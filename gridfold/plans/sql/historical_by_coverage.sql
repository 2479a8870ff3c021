WITH means AS (
    SELECT zone_type, id, variable, date, sum(weight * value) / sum(weight) AS value, sum(weight) AS weight
    FROM cell_months JOIN cell_shares USING (grid_id, cx, cy)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT zone_type, name, id, variable, date, value, coalesce(weight, 0) AS weight
FROM (SELECT * FROM zones, (SELECT DISTINCT variable, date FROM cell_months))
LEFT JOIN means USING (zone_type, id, variable, date)
