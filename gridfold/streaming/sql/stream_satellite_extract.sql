SELECT zone_type, id, scene_id, product, ts, variable, weight, value FROM band_means
