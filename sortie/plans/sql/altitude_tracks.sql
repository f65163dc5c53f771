-- needs: merged_science
WITH b AS (
  SELECT flightNumber, date, LAT_GIN, LON_GIN, floor(ALT_GIN / 200) * 200 AS alt_bin,
         lag(floor(ALT_GIN / 200) * 200) OVER (PARTITION BY flightNumber ORDER BY date) AS prev,
         row_number() OVER (PARTITION BY flightNumber ORDER BY date) AS rn
  FROM merged_science
), r AS (
  SELECT *, sum(CASE WHEN rn = 1 OR alt_bin IS NULL OR prev IS NULL OR alt_bin <> prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY flightNumber ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM b
)
SELECT flightNumber, run, any_value(alt_bin) AS alt_bin, min(date) AS start, max(date) AS "end", count(*) AS n_points,
       list({'lon': LON_GIN, 'lat': LAT_GIN} ORDER BY date) AS path
FROM r GROUP BY flightNumber, run
