-- needs: regional_nox
SELECT flightNumber, spec, region, count(*) AS n,
       quantile_cont(mr, 0.05) AS q05, quantile_cont(mr, 0.5) AS q50, quantile_cont(mr, 0.95) AS q95
FROM regional_nox GROUP BY flightNumber, spec, region
