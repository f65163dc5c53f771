-- private: FGGA rows at the newest revision of their flight
SELECT f.* FROM fgga_samples f
JOIN (SELECT flightNumber, max(revision) AS revision FROM fgga_samples GROUP BY flightNumber) m
  ON f.flightNumber = m.flightNumber AND f.revision = m.revision
