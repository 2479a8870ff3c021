WITH stored AS (
    SELECT 'future' AS family, * FROM stored_future
    UNION ALL BY NAME
    SELECT 'historical' AS family, * FROM stored_historical
), matched AS (
    SELECT *, coalesce(
        (SELECT {id: z.id, name: z.name} FROM zones z WHERE z.zone_type = stored.zone_type AND z.id = stored.id),
        (SELECT CASE WHEN count(*) = 1 THEN any_value({id: z.id, name: z.name}) END
         FROM zones z
         WHERE z.zone_type = 'tribes' AND stored.zone_type = 'tribes'
           AND replace(z.id, '''', '') = replace(stored.id, '''', ''))) AS known
    FROM stored
), judged AS (
    SELECT *, CASE
        WHEN known IS NULL THEN 'unknown_zone'
        WHEN id = known.id AND name IS NOT DISTINCT FROM known.name THEN 'kept'
        WHEN greatest(length(known.id), length(known.name)) > 64 THEN 'refused'
        WHEN id = known.id THEN 'renamed'
        WHEN variable IS NOT NULL AND date IS NOT NULL AND (family = 'historical' OR model || scenario IS NOT NULL)
             AND count(DISTINCT id) OVER (PARTITION BY family, zone_type, known.id, variable, date, model, scenario) > 1
             THEN 'refused'
        ELSE 'rekeyed' END AS change
    FROM matched
)
SELECT family, zone_type,
       CASE WHEN change IN ('rekeyed', 'renamed') THEN known.name ELSE name END AS name,
       CASE WHEN change = 'rekeyed' THEN known.id ELSE id END AS id,
       model, scenario, variable, date, value, change
FROM judged
