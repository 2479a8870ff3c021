SELECT zone_type, id, variable, first(name ORDER BY date DESC) AS name, list(date ORDER BY date DESC) AS dates,
       list(CASE WHEN NOT isnan(value) THEN value END ORDER BY date DESC) AS series_values
FROM (SELECT DISTINCT * FROM stored_historical)
WHERE id IS NOT NULL AND variable IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
