-- The stored future rows fit for analysis, once each.
SELECT DISTINCT zone_type, id, model, scenario, variable, date, value
FROM stored_future
WHERE id IS NOT NULL AND model IS NOT NULL AND scenario IS NOT NULL AND variable IS NOT NULL
  AND date IS NOT NULL AND NOT isnan(value)
