-- needs: lab_results_long
SELECT flightNumber, species, count(*) AS n_analyses,
       count(*) FILTER (WHERE flag = 0) AS n_good,
       count(*) FILTER (WHERE flag = 1) AS n_below_lod,
       count(*) FILTER (WHERE flag = 2) AS n_interference,
       count(*) FILTER (WHERE flag = 3) AS n_bad,
       count(*) FILTER (WHERE flag IS NULL) AS n_unflagged,
       CAST(count(*) FILTER (WHERE flag = 0) AS DOUBLE) / count(*) AS good_fraction
FROM lab_results_long GROUP BY flightNumber, species
