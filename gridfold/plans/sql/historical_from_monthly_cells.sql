SELECT zone_type, name, id, variable, date, value FROM weather_rows
