-- needs: merged_science, merged_hits
SELECT m.flightNumber, h.region, min(m.date) AS start, max(m.date) AS "end", count(*) AS n_points,
       list({'lon': m.LON_GIN, 'lat': m.LAT_GIN} ORDER BY m.date) AS path
FROM merged_science m JOIN merged_hits h ON h.flightNumber = m.flightNumber AND h.date = m.date
GROUP BY m.flightNumber, h.region
