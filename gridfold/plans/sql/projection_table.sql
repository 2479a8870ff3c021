SELECT zone_type, model, scenario, member, variable, name, date, value, id FROM projection_rows
