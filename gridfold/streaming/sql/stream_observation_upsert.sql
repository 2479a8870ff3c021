SELECT zone_type, product, id, day AS date, variable, name, value, received_at
FROM loadable_rows
WHERE day IS NOT NULL AND id IS NOT NULL AND variable IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_type, product, id, day, variable
                           ORDER BY received_at DESC, value DESC NULLS LAST, name DESC NULLS LAST) = 1
