SELECT zone_type, id, model, scenario, variable, date,
       list(member ORDER BY member) AS members, min(value) AS lowest, max(value) AS highest
FROM projection_rows
GROUP BY ALL
HAVING count(*) > 1
