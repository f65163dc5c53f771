-- needs: merged_science
WITH base AS (
  SELECT * FROM merged_science WHERE flightNumber IN (SELECT flightNumber FROM merged_science WHERE mass_bc_ugm3 IS NOT NULL OR n_bc IS NOT NULL)
), e AS (
  SELECT *, (epoch_us(date) - min(epoch_us(date)) OVER (PARTITION BY flightNumber)) / 1e6 AS elapsed FROM base
)
SELECT * FROM (
  SELECT flightNumber, elapsed, 'ALT_GIN' AS name, 'Altitude / m' AS label, CAST(ALT_GIN AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'mass_bc_ugm3' AS name, 'Black Carbon Mass / &mu;g m<sup>-3</sup>' AS label, CAST(mass_bc_ugm3 AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'n_bc' AS name, 'Black Carbon Number / cm<sup>-3</sup>' AS label, CAST(n_bc AS DOUBLE) AS value FROM e
)
