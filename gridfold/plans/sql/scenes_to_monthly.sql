SELECT zone_type, name, id,
       CASE variable WHEN 'ET' THEN 'et_m16' WHEN 'PET' THEN 'pet_m16' ELSE lower(variable) END AS variable,
       date_trunc('month', ts)::DATE AS date,
       CASE WHEN min(product) = 'cover' THEN avg(value)
            WHEN min(product) IN ('mod13', 'myd13') THEN avg(value * 0.0001)
            WHEN min(product) = 'mod16' THEN coalesce(sum(value * 0.1), 0)
            ELSE coalesce(sum(value * 0.0001), 0) END AS value
FROM extracted_rows
WHERE ts < TIMESTAMP '2021-01-01' AND variable <> 'LTR'
GROUP BY 1, 2, 3, 4, 5
