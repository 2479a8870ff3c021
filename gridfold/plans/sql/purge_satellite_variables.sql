SELECT * FROM stored_historical WHERE zone_type <> 'tribes'
UNION ALL
SELECT * FROM stored_historical ANTI JOIN satellite_variables USING (variable) WHERE zone_type = 'tribes'
