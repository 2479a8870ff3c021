SELECT source, coalesce(variable, prefix) AS group_name,
       CASE WHEN variable IN ('pr', 'etr', 'pet') THEN 'sum' WHEN source = 'weather' THEN 'mean' END AS reducer,
       count(*) AS files, sum(bytes)::BIGINT AS bytes, list(path ORDER BY path) AS paths
FROM source_files
WHERE well_named AND (source = 'weather' OR product IN ('mod13', 'myd13'))
GROUP BY ALL
