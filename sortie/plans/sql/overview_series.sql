-- needs: merged_science
WITH base AS (
  SELECT * FROM merged_science
), e AS (
  SELECT *, (epoch_us(date) - min(epoch_us(date)) OVER (PARTITION BY flightNumber)) / 1e6 AS elapsed FROM base
)
SELECT * FROM (
  SELECT flightNumber, elapsed, 'ALT_GIN' AS name, 'Altitude / m' AS label, CAST(ALT_GIN AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'no_mr' AS name, 'NO / pptv' AS label, CAST(no_mr AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'no2_mr' AS name, 'NO<sub>2</sub> / pptv' AS label, CAST(no2_mr AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'co2_drymole' AS name, 'CO<sub>2</sub> / ppmv' AS label, CAST(co2_drymole AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'O3_TECO' AS name, 'O<sub>3</sub> / ppbv' AS label, CAST(O3_TECO AS DOUBLE) AS value FROM e
  UNION ALL
  SELECT flightNumber, elapsed, 'ch4_drymole' AS name, 'CH<sub>4</sub> / ppbv' AS label, CAST(ch4_drymole AS DOUBLE) AS value FROM e
)
