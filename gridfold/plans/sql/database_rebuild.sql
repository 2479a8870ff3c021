WITH offered AS (
    SELECT 'future' AS family, * FROM projection_rows
    UNION ALL BY NAME SELECT 'historical' AS family, * FROM weather_rows
    UNION ALL BY NAME SELECT 'historical' AS family, * FROM satellite_rows
), labelled AS (
    SELECT *, zone_type IN ('county', 'huc', 'tribes', 'blm')
              AND greatest(length(name), length(id), length(model), length(scenario), length(variable)) <= 64 AS fits
    FROM offered
), screened AS (
    SELECT *, fits AND (id IS NULL OR count(*) OVER same_key = 1) AS stored
    FROM labelled
    WINDOW same_key AS (PARTITION BY fits, family, zone_type, id, variable, date, scenario, model)
)
SELECT family, zone_type, variable,
       count(*) FILTER (stored) AS stored_rows, count(*) FILTER (NOT stored) AS refused_rows,
       count(*) FILTER (stored AND value IS NULL) AS missing_values,
       min(date) FILTER (stored) AS first_date, max(date) FILTER (stored) AS last_date,
       sum(value) FILTER (stored) AS value_sum
FROM screened
GROUP BY ALL
