WITH cell_days AS (
    SELECT grid_id, cx, cy, date, max(value) < 1 AS dry
    FROM readings
    WHERE variable = 'pr' AND value IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT grid_id, cx, cy, min(date) AS run_start, max(date) AS run_end, count(*)::INTEGER AS length
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY grid_id, cx, cy ORDER BY date))::INTEGER AS run
        FROM cell_days
        WHERE dry
    )
    GROUP BY grid_id, cx, cy, run
)
SELECT grid_id, cx, cy, last_day, coalesce(max(length) FILTER (run_end = last_day), 0) AS current_run,
       coalesce(max(length), 0) AS longest_run, first(run_start ORDER BY length DESC, run_start) AS longest_start
FROM (SELECT grid_id, cx, cy, max(date) AS last_day FROM cell_days GROUP BY ALL)
LEFT JOIN runs USING (grid_id, cx, cy)
GROUP BY grid_id, cx, cy, last_day
