WITH dry AS (
    SELECT zone_type, id, own.date, own.value
    FROM observed AS own JOIN observed AS peer USING (zone_type, id, variable)
    WHERE variable = 'pr' AND month(own.date) = month(peer.date)
    GROUP BY ALL
    HAVING 4 * count(*) FILTER (peer.value <= own.value) <= count(*)
), numbered AS (
    SELECT *, year(date) * 12 + month(date) - row_number() OVER (PARTITION BY zone_type, id ORDER BY date) AS spell
    FROM dry
)
SELECT zone_type, id, min(date) AS spell_start, max(date) AS spell_end,
       count(*)::INTEGER AS months, sum(value) AS total_pr
FROM numbered
GROUP BY zone_type, id, spell
HAVING count(*) >= 3
