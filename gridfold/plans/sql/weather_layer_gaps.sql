WITH period AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM readings
), expected AS (
    SELECT variable, count(DISTINCT (grid_id, cx, cy)) AS expected_cells FROM readings GROUP BY ALL
), layers AS (
    SELECT variable, date, count(*) AS seen, count(DISTINCT (grid_id, cx, cy)) AS places FROM readings GROUP BY ALL
)
SELECT variable, date,
       CASE WHEN seen IS NULL THEN 'absent' WHEN seen > places THEN 'doubled'
            WHEN places < expected_cells THEN 'incomplete' END AS problem,
       coalesce(seen, 0) AS readings, coalesce(places, 0) AS cells, expected_cells
FROM (SELECT * FROM expected, period) LEFT JOIN layers USING (variable, date)
WHERE problem IS NOT NULL
