SELECT grid_id, cx, cy, if(count(id) = 0, 'gap', 'overlap') AS problem,
       coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS county_ids
FROM (SELECT DISTINCT grid_id, cx, cy FROM readings)
LEFT JOIN (SELECT * FROM held_cells WHERE zone_type = 'county') USING (grid_id, cx, cy)
GROUP BY ALL
HAVING count(id) <> 1
