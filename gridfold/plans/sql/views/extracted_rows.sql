-- A zonal mean, possibly null, for every zone, image and band.
SELECT zone_type, id, name, product, ts, variable, value
FROM (SELECT * FROM zones, scenes JOIN product_bands USING (product))
LEFT JOIN band_means USING (zone_type, id, scene_id, product, ts, variable)
