WITH counts AS (
    SELECT grid_id, cx, cy, date_trunc('month', date)::DATE AS month,
           CASE variable WHEN 'tmmx' THEN 'hot_days' WHEN 'tmmn' THEN 'frost_days' ELSE 'wet_days' END AS indicator,
           count(DISTINCT date) FILTER (
               CASE variable WHEN 'tmmx' THEN value >= 305.15 WHEN 'tmmn' THEN value < 273.15 ELSE value >= 1 END
           ) AS days
    FROM readings
    WHERE variable IN ('tmmx', 'tmmn', 'pr')
    GROUP BY ALL
    HAVING count(value) = count(*)
)
SELECT zone_type, id, indicator, month AS date,
       count(*) AS cells, avg(days) AS mean_days, max(days)::INTEGER AS most_days
FROM counts JOIN held_cells USING (grid_id, cx, cy)
GROUP BY ALL
