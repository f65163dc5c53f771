-- needs: merged_science
WITH l AS (
  SELECT flightNumber, date, O3_TECO, RH_LIQ, ch4_drymole, coalesce(O3_TECO > 300 AND RH_LIQ < 20, false) AS strat
  FROM merged_science
), g AS (
  SELECT *, sum(CASE WHEN strat THEN 0 ELSE 1 END) OVER (PARTITION BY flightNumber ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM l
)
SELECT flightNumber, min(date) AS start, max(date) AS "end", count(*) AS n_buckets, max(O3_TECO) AS max_o3,
       min(RH_LIQ) AS min_rh, min(ch4_drymole) AS min_ch4, bool_and(coalesce(ch4_drymole < 1900, false)) AS ch4_confirmed
FROM g WHERE strat GROUP BY flightNumber, grp
