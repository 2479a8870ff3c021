WITH codes AS (
    SELECT scene_id, product, 'quality' AS field, qa & 1 AS code FROM rated_pixels WHERE product IN ('mod16', 'mod17')
    UNION ALL
    SELECT scene_id, product, 'cloud', (qa >> 3) & 3 FROM rated_pixels WHERE product IN ('mod16', 'mod17')
    UNION ALL
    SELECT scene_id, product, 'quality', qa & 3 FROM rated_pixels WHERE product IN ('mod13', 'myd13')
)
SELECT scene_id, product, field, coalesce(code, -1) AS code, count(*) AS pixels,
       count(*) / sum(count(*)) OVER (PARTITION BY scene_id, field) AS fraction
FROM codes
GROUP BY scene_id, product, field, code
