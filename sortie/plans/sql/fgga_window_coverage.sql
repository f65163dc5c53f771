-- needs: fgga_current, flight_windows_us
WITH r AS (SELECT DISTINCT flightNumber, epoch_us(date) AS us FROM fgga_current)
SELECT r.flightNumber, count(*) AS n_rows,
  count(*) FILTER (WHERE w.start_us IS NOT NULL AND r.us BETWEEN w.start_us AND w.end_us) AS n_inside,
  count(*) FILTER (WHERE w.start_us IS NOT NULL AND r.us < w.start_us) AS n_before,
  count(*) FILTER (WHERE w.start_us IS NOT NULL AND r.us > w.end_us) AS n_after,
  count(*) FILTER (WHERE w.start_us IS NULL) AS n_outside_unknown
FROM r LEFT JOIN flight_windows_us w ON w.flightNumber = r.flightNumber
GROUP BY r.flightNumber
