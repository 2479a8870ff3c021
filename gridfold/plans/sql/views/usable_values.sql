-- One row per pixel and band of its product whose value is usable.
SELECT scene_id, product, ts, grid_id, cx, cy, variable,
       CASE variable
           WHEN 'ET' THEN et WHEN 'PET' THEN pet WHEN 'Gpp' THEN gpp WHEN 'NDVI' THEN ndvi WHEN 'EVI' THEN evi
           WHEN 'AFG' THEN afg WHEN 'BGR' THEN bgr WHEN 'LTR' THEN ltr
           WHEN 'PFG' THEN pfg WHEN 'SHR' THEN shr WHEN 'TRE' THEN tre
           WHEN 'afgNPP' THEN afgnpp WHEN 'pfgNPP' THEN pfgnpp WHEN 'shrNPP' THEN shrnpp WHEN 'treNPP' THEN trenpp
       END AS value
FROM rated_pixels JOIN product_bands USING (product)
WHERE passes AND NOT isnan(value)
