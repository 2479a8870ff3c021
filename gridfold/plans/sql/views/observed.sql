-- The stored historical rows fit for analysis, once each.
SELECT DISTINCT zone_type, id, variable, date, value
FROM stored_historical
WHERE id IS NOT NULL AND variable IS NOT NULL AND day(date) = 1 AND NOT isnan(value)
