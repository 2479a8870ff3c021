WITH pairs AS (
    SELECT zone_type, id, lower(variable) AS variable, date_trunc('month', day) AS month,
           avg(value) FILTER (product = 'mod13') * 0.0001 AS y, avg(value) FILTER (product = 'myd13') * 0.0001 AS x
    FROM loadable_rows
    WHERE day IS NOT NULL AND id IS NOT NULL AND lower(variable) IN ('ndvi', 'evi')
    GROUP BY ALL
    HAVING x IS NOT NULL AND y IS NOT NULL
), lines AS (
    SELECT zone_type, variable, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs
    GROUP BY ALL
    HAVING max(x) - min(x) > 1e-13
)
SELECT zone_type, variable, count(*) AS pairs, slope, intercept,
       sqrt(avg((y - x) ^ 2)) AS rmse_before, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse_after
FROM pairs LEFT JOIN lines USING (zone_type, variable)
GROUP BY ALL
