-- needs: merged_science, merged_hits
WITH p AS (
  SELECT flightNumber, date, row_number() OVER (PARTITION BY flightNumber ORDER BY date) AS pos FROM merged_science
), t AS (
  SELECT p.flightNumber, p.date, p.pos, h.region,
         p.pos - row_number() OVER (PARTITION BY p.flightNumber, h.region ORDER BY p.pos) AS grp
  FROM p JOIN merged_hits h ON h.flightNumber = p.flightNumber AND h.date = p.date
)
SELECT flightNumber, region, min(date) AS start, max(date) AS "end", count(*) AS n_buckets
FROM t GROUP BY flightNumber, region, grp
