-- private: nitrate rows at the newest revision of their flight
SELECT n.* FROM nitrate_samples n
JOIN (SELECT flightNumber, max(revision) AS revision FROM nitrate_samples GROUP BY flightNumber) m
  ON n.flightNumber = m.flightNumber AND n.revision = m.revision
