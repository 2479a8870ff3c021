SELECT zone_type, name, id, variable, date, value
FROM weather_rows ANTI JOIN stored_historical USING (zone_type, id)
WHERE greatest(length(name), length(id), length(variable)) <= 64
