-- needs: regional_nox
SELECT spec, region, round_even(ALT_GIN, -3) AS alt1000, count(*) AS n, count(DISTINCT flightNumber) AS n_flights,
       avg(mr) AS mean_mr, min(mr) AS min_mr, max(mr) AS max_mr, quantile_cont(mr, 0.5) AS median_mr
FROM regional_nox GROUP BY spec, region, round_even(ALT_GIN, -3)
