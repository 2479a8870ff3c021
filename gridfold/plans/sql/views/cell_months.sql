-- Each cell's monthly weather; null if any reading is missing.
SELECT grid_id, cx, cy, variable, date_trunc('month', date)::DATE AS date, count(*) AS readings,
       CASE WHEN count(value) < count(*) THEN NULL
            WHEN variable IN ('pr', 'etr', 'pet') THEN sum(value)
            ELSE avg(value) END AS value
FROM readings
GROUP BY 1, 2, 3, 4, 5
