SELECT zone_type, id, variable, month(date)::INTEGER AS month, count(*) AS years,
       avg(value) AS normal, stddev_samp(value) AS spread, min(value) AS lowest, max(value) AS highest
FROM observed
WHERE year(date) BETWEEN 1991 AND 2020
GROUP BY ALL
