SELECT zone_type, id, variable, year(date)::INTEGER AS year, count(*) AS months,
       if(variable IN ('pr', 'etr', 'pet', 'et_m16', 'pet_m16', 'gpp') OR contains(variable, 'npp'),
          sum(value), avg(value)) AS value
FROM observed
GROUP BY 1, 2, 3, 4
