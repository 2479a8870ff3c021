SELECT zone_type, id, name,
       [[[[6371007.181 * radians(point[1]) * cos(radians(point[2])), 6371007.181 * radians(point[2])]
          FOR point IN ring] FOR ring IN polygon] FOR polygon IN geometry] AS geometry
FROM zones
