-- The observations that are loaded, under their stored names and in physical units.
SELECT zone_type, product, name, id, stored AS variable, day, date_trunc('month', day)::DATE AS date,
       value * CASE WHEN stored IN ('ndvi', 'evi', 'gpp') OR contains(stored, 'npp') THEN 0.0001
                    WHEN stored IN ('et_m16', 'pet_m16') THEN 0.1
                    ELSE 1 END AS value
FROM (
    SELECT *, lower(CASE variable WHEN 'mean' THEN 'gpp' WHEN 'ET' THEN 'et_m16' WHEN 'PET' THEN 'pet_m16'
                                  ELSE variable END) AS stored
    FROM loadable_rows
)
WHERE stored <> 'ltr' AND day < DATE '2021-01-01'
