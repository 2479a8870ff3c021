WITH changes AS (
    SELECT zone_type, id, scenario, variable, model,
           CASE WHEN month(date) IN (12, 1, 2) THEN 'DJF' WHEN month(date) <= 5 THEN 'MAM'
                WHEN month(date) <= 8 THEN 'JJA' ELSE 'SON' END AS season,
           avg(value) FILTER (year(date) BETWEEN 2015 AND 2034) AS early,
           avg(value) FILTER (year(date) BETWEEN 2040 AND 2069) - early AS change
    FROM projected
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT zone_type, id, scenario, variable, season, count(*) AS models, avg(early) AS baseline,
       avg(change) AS mean_change, min(change) AS lowest_change, max(change) AS highest_change,
       count(*) FILTER (change > 1e-9) AS models_rising
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
