SELECT zone_type, product, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS date, id, name, variable, value
FROM extracted_rows
