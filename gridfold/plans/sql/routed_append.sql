WITH offered AS (
    SELECT DISTINCT zone_type, if(product IN ('mod13', 'myd13'), 'mcd13', product) AS product,
           name, id, variable, date
    FROM scaled_rows
), screened AS (
    SELECT zone_type, product, stored,
           greatest(length(name), length(id), length(variable)) > 64 AS too_long,
           id IS NOT NULL AND count(*) OVER (PARTITION BY zone_type, id, variable, date) > 1 AS repeated
    FROM offered
    LEFT JOIN (SELECT DISTINCT zone_type, id, variable, date, true AS stored FROM stored_historical)
        USING (zone_type, id, variable, date)
), batches AS (
    SELECT zone_type, product,
           CASE WHEN bool_or(too_long) THEN 'long_label' WHEN bool_or(repeated) THEN 'repeated_key'
                WHEN bool_or(stored) THEN 'stored_key' ELSE 'loaded' END AS status,
           count(*) AS offered_rows, if(status = 'loaded', offered_rows, 0) AS added_rows
    FROM screened
    GROUP BY zone_type, product
)
SELECT *, (sum(added_rows) OVER (PARTITION BY zone_type)
           + (SELECT count(*) FROM stored_historical AS s WHERE s.zone_type = b.zone_type))::BIGINT AS table_rows
FROM batches AS b
