-- The monthly satellite series.
SELECT zone_type, name, id, variable, date,
       CASE WHEN variable IN ('afg', 'bgr', 'evi', 'ndvi', 'pfg', 'shr', 'tre') THEN avg(value)
            ELSE coalesce(sum(value), 0) END AS value
FROM scaled_rows
GROUP BY zone_type, name, id, variable, date
