SELECT zone_type, id, variable, (date + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_date - INTERVAL 1 MONTH)::DATE AS gap_end, (date_diff('month', date, next_date) - 1)::INTEGER AS months
FROM (SELECT *, lead(date) OVER (PARTITION BY zone_type, id, variable ORDER BY date) AS next_date FROM observed)
WHERE months > 0 AND variable NOT IN ('afg', 'bgr', 'ltr', 'pfg', 'shr', 'tre') AND NOT contains(variable, 'npp')
