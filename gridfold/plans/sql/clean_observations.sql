SELECT zone_type, product, name, id, variable, day AS date, value FROM scaled_rows
