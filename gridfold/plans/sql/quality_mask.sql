SELECT scene_id, product, ts, cx, cy, passes AS kept,
       if(passes AND product = 'mod16' AND NOT isnan(et), et, NULL) AS et,
       if(passes AND product = 'mod16' AND NOT isnan(pet), pet, NULL) AS pet,
       if(passes AND product = 'mod17' AND NOT isnan(gpp), gpp, NULL) AS gpp,
       if(passes AND product IN ('mod13', 'myd13') AND NOT isnan(ndvi), ndvi, NULL) AS ndvi,
       if(passes AND product IN ('mod13', 'myd13') AND NOT isnan(evi), evi, NULL) AS evi
FROM rated_pixels
WHERE product IN ('mod16', 'mod17', 'mod13', 'myd13')
