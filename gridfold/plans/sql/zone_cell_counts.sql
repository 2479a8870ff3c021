SELECT zone_type, id, grid_id, coalesce(held, 0) AS held_cells, coalesce(covered, 0) AS covered_cells
FROM (SELECT zone_type, id, grid_id FROM zones, grids)
LEFT JOIN (SELECT zone_type, id, grid_id, count(*) AS held FROM held_cells GROUP BY ALL)
    USING (zone_type, id, grid_id)
LEFT JOIN (SELECT zone_type, id, grid_id, sum(weight) AS covered FROM cell_shares GROUP BY ALL)
    USING (zone_type, id, grid_id)
