SELECT zone_type, id, variable, date, count(*) AS batch_rows, bool_or(stored IS NOT NULL) AS already_stored
FROM satellite_rows
LEFT JOIN (SELECT DISTINCT zone_type, id, variable, date, true AS stored FROM stored_historical)
    USING (zone_type, id, variable, date)
WHERE id IS NOT NULL
GROUP BY ALL
HAVING batch_rows > 1 OR already_stored
