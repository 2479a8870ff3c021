-- The observations of loadable files, with their day if they have one, and NaN as null.
SELECT regexp_replace(split_part(file_name, '_', 1), '^tribe$', 'tribes') AS zone_type,
       regexp_extract(file_name, '_(.*)\.csv', 1) AS product, id, name, variable, received_at,
       CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
            THEN TRY_CAST(date[:10] AS DATE) END AS day,
       CASE WHEN NOT isnan(value) THEN value END AS value
FROM observations
WHERE regexp_full_match(file_name, '(county|huc|tribe|tribes|blm)_[A-Za-z0-9]+\.csv')
  AND NOT ends_with(file_name, '_preprocess.csv')
