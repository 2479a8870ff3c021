WITH fresh AS (
    SELECT * FROM weather_rows WHERE greatest(length(name), length(id), length(variable)) <= 64
)
SELECT *, 'updated' AS change FROM fresh SEMI JOIN stored_historical USING (zone_type, id, variable, date)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN stored_historical USING (zone_type, id, variable, date)
UNION ALL
SELECT *, 'kept' FROM stored_historical ANTI JOIN fresh USING (zone_type, id, variable, date)
