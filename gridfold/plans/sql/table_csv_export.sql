SELECT dataset, nullif(name, '') AS name, nullif(id, '') AS id, nullif(model, '') AS model,
       nullif(scenario, '') AS scenario, nullif(variable, '') AS variable, date,
       CASE WHEN NOT isnan(value) THEN value END AS value
FROM (
    SELECT *, zone_type AS dataset FROM stored_future
    UNION ALL BY NAME
    SELECT *, zone_type || '_historical' AS dataset FROM stored_historical
)
WHERE zone_type IN ('county', 'huc', 'tribes', 'blm')
