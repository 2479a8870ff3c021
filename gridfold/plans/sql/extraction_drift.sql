WITH staged AS (
    SELECT zone_type, id, product, day AS date,
           CASE WHEN product = 'mod17' AND variable = 'mean' THEN 'Gpp' ELSE variable END AS variable,
           count(*) AS sightings, first(value ORDER BY received_at DESC, value DESC NULLS LAST) AS staged_value
    FROM loadable_rows
    GROUP BY ALL
), fresh AS (
    SELECT zone_type, id, scene_id, product, ts::DATE AS date, variable, value AS fresh_value
    FROM (SELECT * FROM zones, scenes JOIN product_bands USING (product))
    LEFT JOIN band_means USING (zone_type, id, scene_id, product, ts, variable)
)
SELECT zone_type, id, scene_id, product, date, variable, coalesce(sightings, 0) AS staged_rows, staged_value, fresh_value,
       CASE WHEN sightings IS NULL THEN 'not_staged'
            WHEN staged_value IS NULL AND fresh_value IS NULL THEN 'both_missing'
            WHEN staged_value IS NULL THEN 'staged_missing'
            WHEN fresh_value IS NULL THEN 'fresh_missing'
            WHEN abs(staged_value - fresh_value) > 1e-6 + 5e-2 * abs(fresh_value) THEN 'drifted'
            ELSE 'agrees' END AS status
FROM fresh LEFT JOIN staged USING (zone_type, id, product, date, variable)
