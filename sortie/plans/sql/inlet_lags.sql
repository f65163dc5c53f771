-- needs: core_current, fgga_current, flight_windows_us, nitrates_10hz_us
WITH o AS (
  SELECT c.flightNumber, epoch_us(c.date) // 1000000 AS t, avg(CASE WHEN isnan(O3_TECO) THEN NULL ELSE O3_TECO END) AS v
  FROM core_current c JOIN flight_windows_us w ON w.flightNumber = c.flightNumber
  WHERE epoch_us(c.date) BETWEEN w.start_us AND w.end_us GROUP BY ALL
), g AS (
  SELECT DISTINCT f.flightNumber, epoch_us(f.date) AS us, co2_drymole - co2_bias AS co2, ch4_drymole - ch4_bias AS ch4
  FROM fgga_current f JOIN flight_windows_us w ON w.flightNumber = f.flightNumber
  WHERE epoch_us(f.date) BETWEEN w.start_us AND w.end_us
), s AS (
  SELECT flightNumber, spec AS signal, b01 // 1000000 AS t, avg(mr) AS v FROM nitrates_10hz_us
  WHERE mr BETWEEN -1e6 AND 1e6 GROUP BY ALL
  UNION ALL SELECT flightNumber, 'co2', us // 1000000, avg(co2) FROM g WHERE NOT isnan(co2) GROUP BY ALL
  UNION ALL SELECT flightNumber, 'ch4', us // 1000000, avg(ch4) FROM g WHERE NOT isnan(ch4) GROUP BY ALL
), p AS (
  SELECT s.flightNumber, s.signal, l.lag, count(o.v) AS n,
         CASE WHEN count(o.v) > 1 AND min(o.v) < max(o.v) AND min(CASE WHEN o.v IS NOT NULL THEN s.v END) < max(CASE WHEN o.v IS NOT NULL THEN s.v END)
              THEN corr(s.v, o.v) END AS r
  FROM s CROSS JOIN (SELECT unnest(range(-30, 31)) AS lag) l
  LEFT JOIN o ON o.flightNumber = s.flightNumber AND o.t = s.t - l.lag
  GROUP BY ALL
), k AS (
  SELECT *, r IS NOT NULL AND 2 * n >= max(n) OVER (PARTITION BY flightNumber, signal) AS counts FROM p
), b AS (
  SELECT *, row_number() OVER (PARTITION BY flightNumber, signal ORDER BY counts DESC, round(abs(r), 9) DESC, abs(lag), lag) AS place,
         max(CASE WHEN lag = 0 THEN r END) OVER (PARTITION BY flightNumber, signal) AS r_zero FROM k
)
SELECT flightNumber, signal, CASE WHEN counts THEN lag END AS lag, CASE WHEN counts THEN n END AS n, CASE WHEN counts THEN r END AS r, r_zero
FROM b WHERE place = 1
