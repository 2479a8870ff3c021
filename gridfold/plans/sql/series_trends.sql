WITH levels AS (
    SELECT zone_type, id, variable, year(date)::INTEGER AS year, avg(value) AS level
    FROM observed
    GROUP BY ALL
    HAVING count(*) = 12
), robust AS (
    SELECT zone_type, id, variable, 10 * median((b.level - a.level) / (b.year - a.year)) AS median_slope
    FROM levels AS a JOIN levels AS b USING (zone_type, id, variable)
    WHERE a.year < b.year
    GROUP BY ALL
)
SELECT zone_type, id, variable, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       10 * regr_slope(level, year) AS slope, median_slope
FROM levels JOIN robust USING (zone_type, id, variable)
GROUP BY ALL
HAVING count(*) >= 10
