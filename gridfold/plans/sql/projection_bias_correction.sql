WITH paired AS (
    SELECT p.*, o.value AS partner, if(o.value IS NULL, NULL, p.value) AS own
    FROM projected AS p
    LEFT JOIN observed AS o ON o.zone_type = p.zone_type AND o.id = p.id AND o.date = date_trunc('month', p.date)
                           AND o.variable = if(p.variable = 'pr', 'pr', 'tmmx')
    WHERE p.variable IN ('pr', 'tasmax')
)
SELECT zone_type, id, model, scenario, variable, date, value, count(partner) OVER fit AS pairs,
       if(variable = 'pr', value * avg(partner) OVER fit / nullif(avg(own) OVER fit, 0),
                           value + avg(partner) OVER fit - avg(own) OVER fit) AS corrected
FROM paired
WINDOW fit AS (PARTITION BY zone_type, id, model, scenario, variable, month(date))
