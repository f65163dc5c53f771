-- needs: merged_science
WITH b AS (
  SELECT *, CASE WHEN ALT_GIN BETWEEN 9000 AND 9400 THEN 1 WHEN ALT_GIN > 9400 AND ALT_GIN <= 9600 THEN 2
                 WHEN ALT_GIN > 10000 THEN 3 ELSE 0 END AS band
  FROM merged_science
)
SELECT flightNumber, band, count(*) AS n_buckets, 10 * count(*) AS seconds, avg(no_mr) AS no_mr, avg(no2_mr) AS no2_mr,
       avg(O3_TECO) AS O3_TECO
FROM b GROUP BY flightNumber, band
