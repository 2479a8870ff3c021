SELECT * FROM stored_historical ANTI JOIN satellite_variables USING (variable)
UNION ALL
SELECT *
FROM satellite_rows SEMI JOIN satellite_variables USING (variable)
WHERE greatest(length(name), length(id), length(variable)) <= 64
QUALIFY id IS NULL OR count(*) OVER (PARTITION BY zone_type, id, variable, date) = 1
