-- needs: merged_science
WITH base AS (
  SELECT * FROM merged_science WHERE flightNumber IN (SELECT flightNumber FROM merged_science WHERE nh4 IS NOT NULL OR no3 IS NOT NULL OR org IS NOT NULL OR so4 IS NOT NULL)
), e AS (
  SELECT *, (epoch_us(date) - min(epoch_us(date)) OVER (PARTITION BY flightNumber)) / 1e6 AS elapsed FROM base
)
SELECT * FROM (
  SELECT flightNumber, elapsed, 'ALT_GIN' AS name, 'Altitude / m' AS label, CAST(ALT_GIN AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'nh4' AS name, 'NH<sub>4</sub> / &mu;g m<sup>-3</sup>' AS label, CAST(nh4 AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'no3' AS name, 'NO<sub>3</sub> / &mu;g m<sup>-3</sup>' AS label, CAST(no3 AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'org' AS name, 'Organic / &mu;g m<sup>-3</sup>' AS label, CAST(org AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'so4' AS name, 'SO<sub>4</sub> / &mu;g m<sup>-3</sup>' AS label, CAST(so4 AS DOUBLE) AS value FROM e
)
