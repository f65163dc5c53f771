-- private: core rows at the newest revision of their flight
SELECT c.* FROM core_samples c
JOIN (SELECT flightNumber, max(revision) AS revision FROM core_samples GROUP BY flightNumber) m
  ON c.flightNumber = m.flightNumber AND c.revision = m.revision
