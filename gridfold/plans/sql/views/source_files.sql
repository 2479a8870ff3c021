-- The source files of the jobs, with the fields of their names.
WITH chosen AS (
    SELECT path, octet_length(content) AS bytes,
           CASE WHEN path LIKE 'weather/%.nc' THEN 'weather'
                WHEN path LIKE 'projections/%' AND path NOT LIKE '%/derived%' AND path NOT LIKE '%.json'
                    THEN 'projection'
                WHEN path LIKE 'staged/%.csv' AND path NOT LIKE '%preprocess.csv' THEN 'satellite' END AS source,
           string_split_regex(regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', ''),
                              if(source = 'projection', '_', '[^A-Za-z0-9]+')) AS fields,
           len(fields) = if(source = 'projection', 4, 2) AND NOT list_contains(fields, '') AS well_named,
           if(well_named, source, NULL) AS layout
    FROM inbox_files
)
SELECT path, source, well_named,
       if(layout = 'projection', fields[1], NULL) AS model,
       if(layout = 'projection', fields[2], NULL) AS scenario,
       if(layout = 'projection', fields[3], NULL) AS member,
       CASE layout WHEN 'projection' THEN fields[4] WHEN 'weather' THEN fields[1] END AS variable,
       if(layout = 'weather', fields[2], NULL) AS year,
       if(layout = 'satellite', fields[1], NULL) AS prefix,
       if(layout = 'satellite', fields[2], NULL) AS product,
       bytes
FROM chosen
WHERE source IS NOT NULL
