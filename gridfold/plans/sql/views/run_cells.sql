-- The dated cells of the well-named climate model files, with NaN as null.
WITH runs AS (
    SELECT *, string_split(regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', ''), '_') AS fields
    FROM projection_files
    WHERE NOT contains(path, '/derived') AND NOT ends_with(path, '.json')
)
SELECT fields[1] AS model, fields[2] AS scenario, fields[3] AS member, fields[4] AS variable,
       time_axis[layer] AS date, grid_id, cx, cy, CASE WHEN NOT isnan(value) THEN value END AS value
FROM projection_cells JOIN runs USING (file_id)
WHERE len(fields) = 4 AND NOT list_contains(fields, '') AND layer >= 1 AND time_axis[layer] IS NOT NULL
