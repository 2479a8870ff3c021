SELECT zone_type, name, id, model, scenario, variable, date, value
FROM projection_rows ANTI JOIN stored_future USING (zone_type, id, variable, date, scenario, model)
WHERE greatest(length(name), length(id), length(model), length(scenario), length(variable)) <= 64
QUALIFY count(*) OVER (PARTITION BY zone_type, id, variable, date, scenario, model) = 1
