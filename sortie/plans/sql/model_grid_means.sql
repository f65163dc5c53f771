-- needs: merged_science
SELECT floor(LAT_GIN / 0.5) * 0.5 AS lat_cell, floor(LON_GIN / 0.5) * 0.5 AS lon_cell, round_even(ALT_GIN / 1000, 0) * 1000 AS alt1000,
       date_trunc('hour', date) AS hour, name, count(*) AS n, count(DISTINCT flightNumber) AS n_flights, avg(value) AS mean, stddev_samp(value) AS sd
FROM merged_science UNPIVOT (value FOR name IN (O3_TECO, no_mr, no2_mr, co2_drymole, ch4_drymole, chl, nh4, no3, org, so4, mass_bc_ugm3, n_bc))
WHERE LAT_GIN IS NOT NULL AND LON_GIN IS NOT NULL AND ALT_GIN IS NOT NULL
GROUP BY ALL
