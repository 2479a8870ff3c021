WITH by_time AS (
    SELECT zone_type, id, variable, date, avg(value) AS time_first
    FROM cell_months JOIN held_cells USING (grid_id, cx, cy)
    GROUP BY ALL
), zone_days AS (
    SELECT zone_type, id, variable, date AS day, avg(value) AS mean, count(*) - count(value) AS missing
    FROM readings JOIN held_cells USING (grid_id, cx, cy)
    GROUP BY ALL
), by_space AS (
    SELECT zone_type, id, variable, date_trunc('month', day)::DATE AS date,
           if(variable IN ('pr', 'etr', 'pet'), sum(mean), avg(mean)) AS space_first,
           sum(missing)::BIGINT AS missing_readings
    FROM zone_days
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM by_time JOIN by_space USING (zone_type, id, variable, date)
