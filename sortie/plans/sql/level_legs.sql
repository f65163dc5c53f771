-- needs: merged_science
WITH l AS (
  SELECT flightNumber, date, ALT_GIN,
         coalesce(abs(ALT_GIN - lag(ALT_GIN, 2) OVER (PARTITION BY flightNumber ORDER BY date)) < 20, false) AS level
  FROM merged_science
), g AS (
  SELECT *, sum(CASE WHEN level THEN 0 ELSE 1 END) OVER (PARTITION BY flightNumber ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM l
)
SELECT flightNumber, min(date) AS start, max(date) AS "end", count(*) AS n_buckets, avg(ALT_GIN) AS mean_alt,
       min(ALT_GIN) AS min_alt, max(ALT_GIN) AS max_alt
FROM g WHERE level GROUP BY flightNumber, grp
