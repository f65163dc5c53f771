-- needs: regional_nox, flight_windows_us
WITH f AS (
  SELECT w.flightNumber AS a, lead(w.flightNumber) OVER (PARTITION BY l.aircraft, w.day_us ORDER BY w.start_us, w.flightNumber) AS b
  FROM flight_windows_us w JOIN flight_list l ON l.flightNumber = w.flightNumber
), g AS (
  SELECT DISTINCT f.a, f.b, r.region, r.spec FROM f JOIN regional_nox r ON r.flightNumber IN (f.a, f.b) WHERE f.b IS NOT NULL
), m AS (
  SELECT flightNumber, region, spec, count(*) AS n, avg(ALT_GIN) AS alt, avg(mr) AS mr FROM regional_nox GROUP BY ALL
)
SELECT g.a AS first_flight, g.b AS second_flight, g.region, g.spec, coalesce(x.n, 0) AS n_first, coalesce(y.n, 0) AS n_second,
       x.alt AS alt_first, y.alt AS alt_second, y.alt - x.alt AS alt_change,
       x.mr AS mr_first, y.mr AS mr_second, y.mr - x.mr AS mr_change
FROM g LEFT JOIN m x ON x.flightNumber = g.a AND x.region = g.region AND x.spec = g.spec
LEFT JOIN m y ON y.flightNumber = g.b AND y.region = g.region AND y.spec = g.spec
