SELECT product, zone_type,
       if(product IN ('mod13', 'mod16', 'mod17'), 500, 30) AS metres,
       replace(zone_type, 'tribes', 'tribe') || '_' || product || '.csv' AS output_name,
       image_count AS scenes, pixel_count AS pixels, zone_count AS zones,
       image_count * zone_count * bands AS expected_rows
FROM (
    SELECT product, count(*) AS bands,
           (SELECT count(*) FROM scenes WHERE scenes.product = b.product) AS image_count,
           (SELECT count(*) FROM rated_pixels WHERE rated_pixels.product = b.product) AS pixel_count
    FROM product_bands AS b
    GROUP BY product
), (
    SELECT zone_type, count(id) AS zone_count
    FROM (SELECT unnest(['county', 'huc', 'tribes', 'blm']) AS zone_type) LEFT JOIN zones USING (zone_type)
    GROUP BY zone_type
)
