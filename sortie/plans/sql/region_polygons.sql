SELECT region, list({'lon': lon, 'lat': lat} ORDER BY vertex) AS ring, count(*) AS n_vertices
FROM region_vertices GROUP BY region
