-- The weather rows of well-named files and layers, with NaN as null.
SELECT path, layer_name, grid_id, cx, cy, received_at,
       regexp_extract(string_split(path, '/')[-1], '^[A-Za-z0-9]+') AS variable,
       DATE '1900-01-01' + TRY_CAST(regexp_extract(layer_name, '=([0-9]{1,5})', 1) AS INTEGER) AS date,
       CASE WHEN NOT isnan(value) THEN value END AS value
FROM weather_cells
WHERE regexp_full_match(string_split(path, '/')[-1], '[A-Za-z0-9]+[^A-Za-z0-9]+[0-9]{4}\.nc')
  AND regexp_full_match(layer_name, '[^=]*=[0-9]{1,5}(\.[0-9]+)?')
