-- needs: merged_science
SELECT flightNumber, floor(ALT_GIN / 200) * 200 AS alt_bin, count(*) AS n_buckets, avg(no_mr) AS no_mr, avg(no2_mr) AS no2_mr,
       avg(O3_TECO) AS O3_TECO, avg(co2_drymole) AS co2_drymole
FROM merged_science WHERE ALT_GIN IS NOT NULL GROUP BY flightNumber, floor(ALT_GIN / 200) * 200
