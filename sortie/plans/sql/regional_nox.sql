-- needs: merged_series, merged_hits
WITH l AS (
  SELECT *, abs(ALT_GIN - lag(ALT_GIN, 2) OVER (PARTITION BY flightNumber ORDER BY date)) < 20 AS level FROM merged_series
), s AS (
  SELECT flightNumber, date, ALT_GIN, level, 'no' AS spec, no_mr AS mr, no_u AS u, no_lod AS lod FROM l
  UNION ALL
  SELECT flightNumber, date, ALT_GIN, level, 'no2' AS spec, no2_mr AS mr, no2_u AS u, no2_lod AS lod FROM l
)
SELECT s.flightNumber, s.date, s.spec, h.region, s.ALT_GIN, s.mr, s.u, s.lod
FROM s JOIN merged_hits h ON h.flightNumber = s.flightNumber AND h.date = s.date
WHERE ((s.mr - s.u) < s.lod) = false AND s.mr IS NOT NULL AND s.level AND s.ALT_GIN > 8000
