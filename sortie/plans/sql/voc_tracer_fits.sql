-- needs: bottle_merge
WITH v AS (
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, name AS voc, value AS y
  FROM bottle_merge UNPIVOT INCLUDE NULLS (value FOR name IN (ethane, ethene, propane, propene, ethyne, iso_butane, n_butane, benzene, toluene, isoprene))
), t AS (
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, name AS tracer, value AS x
  FROM bottle_merge UNPIVOT INCLUDE NULLS (value FOR name IN (O3_TECO, no_mr, no2_mr, co2_drymole, ch4_drymole, chl, nh4, no3, org, so4, mass_bc_ugm3, n_bc))
), p AS (
  SELECT voc, tracer, CASE WHEN y IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL THEN y END AS y
  FROM v JOIN t USING (flightNumber, swas_case, swas_bottle, gc_date_time)
)
SELECT voc, tracer, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM p GROUP BY voc, tracer
