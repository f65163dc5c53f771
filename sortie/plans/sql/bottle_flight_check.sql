-- needs: tidy_lab_results, flight_windows_us
WITH b AS (
  SELECT t.flightNumber, t.swas_case, t.swas_bottle, t.gc_date_time, t.start_sample_date_time, fl.aircraft
  FROM tidy_lab_results t LEFT JOIN flight_list fl ON fl.flightNumber = t.flightNumber
), m AS (
  SELECT b.flightNumber, b.swas_case, b.swas_bottle, b.gc_date_time, b.start_sample_date_time, min(w.flightNumber) AS window_flight
  FROM b LEFT JOIN (SELECT w.*, fl.aircraft FROM flight_windows_us w JOIN flight_list fl ON fl.flightNumber = w.flightNumber) w
    ON w.aircraft = b.aircraft AND epoch_us(b.start_sample_date_time) BETWEEN w.start_us AND w.end_us
  GROUP BY b.flightNumber, b.swas_case, b.swas_bottle, b.gc_date_time, b.start_sample_date_time
)
SELECT *, CASE WHEN window_flight IS NULL THEN 'outside' WHEN window_flight = flightNumber THEN 'match' ELSE 'other_flight' END AS status
FROM m
