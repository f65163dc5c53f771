-- needs: merged_science, merged_hits
SELECT m.flightNumber, m.date, m.LAT_GIN, m.LON_GIN, m.ALT_GIN, h.region
FROM merged_science m LEFT JOIN merged_hits h ON h.flightNumber = m.flightNumber AND h.date = m.date
