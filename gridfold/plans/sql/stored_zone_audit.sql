WITH stored AS (
    SELECT 'historical' AS family, zone_type, id, name, 1 AS one FROM stored_historical WHERE id IS NOT NULL
    UNION ALL
    SELECT 'future', zone_type, id, name, 1 FROM stored_future WHERE id IS NOT NULL
), listed AS (
    SELECT unnest(['historical', 'future']) AS family, zone_type, id, name AS zone_name, true AS known FROM zones
), counted AS (
    SELECT family, zone_type, id, known, count(one) AS stored_rows,
           count(one) FILTER (known AND name IS DISTINCT FROM zone_name) AS other_name_rows
    FROM stored FULL JOIN listed USING (family, zone_type, id)
    GROUP BY ALL
)
SELECT family, zone_type, id,
       CASE WHEN known IS NULL THEN 'unknown_zone' WHEN stored_rows = 0 THEN 'not_loaded'
            WHEN other_name_rows > 0 THEN 'outdated_name' ELSE 'ok' END AS status,
       stored_rows, other_name_rows
FROM counted
