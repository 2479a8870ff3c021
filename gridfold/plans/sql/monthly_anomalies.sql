SELECT zone_type, id, variable, own.date, own.value,
       avg(peer.value) FILTER (year(peer.date) BETWEEN 1991 AND 2020) AS normal, own.value - normal AS anomaly,
       count(*) AS years, 1 + count(*) FILTER (peer.value > own.value) AS rank_high,
       100 * count(*) FILTER (peer.value <= own.value) / count(*) AS percentile
FROM observed AS own JOIN observed AS peer USING (zone_type, id, variable)
WHERE month(own.date) = month(peer.date)
GROUP BY zone_type, id, variable, own.date, own.value
