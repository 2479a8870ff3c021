SELECT path, source, well_named, model, scenario, member, variable, year, prefix, product, bytes
FROM source_files
