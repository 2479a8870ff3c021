SELECT split_part(file_name, '_', 1) || '_mcd13.csv' AS file_name, date, id, name, variable,
       CASE WHEN NOT isnan(value) THEN value END AS value
FROM observations
WHERE regexp_full_match(file_name, '[A-Za-z0-9]+_(mod13|myd13)\.csv')
