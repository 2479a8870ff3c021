-- Every zone's monthly weather for every variable and month.
WITH means AS (
    SELECT zone_type, id, variable, date, avg(value) AS value
    FROM cell_months JOIN held_cells USING (grid_id, cx, cy)
    GROUP BY ALL
), wanted AS (
    SELECT zone_type, name, id, variable, date FROM zones, (SELECT DISTINCT variable, date FROM cell_months)
)
SELECT zone_type, name, id, variable, date, value
FROM wanted LEFT JOIN means USING (zone_type, id, variable, date)
