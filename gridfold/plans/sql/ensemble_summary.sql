SELECT zone_type, id, scenario, variable, date, count(*) AS models, avg(value) AS mean,
       quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90
FROM (
    SELECT zone_type, id, scenario, variable, model, date_trunc('month', date)::DATE AS date, avg(value) AS value
    FROM projected
    GROUP BY ALL
)
GROUP BY ALL
