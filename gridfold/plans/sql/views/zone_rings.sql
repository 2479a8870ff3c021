-- Every ring of every zone; ring 1 of a polygon is its shell.
SELECT zone_type, id, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points
FROM (SELECT zone_type, id, generate_subscripts(geometry, 1) AS polygon, unnest(geometry) AS rings FROM zones)
