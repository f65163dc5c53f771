-- needs: flight_windows_us, merged_series, tidy_lab_results
WITH s AS (
  SELECT flightNumber, count(*) AS n_buckets, avg(no_mr) AS mean_no, avg(no2_mr) AS mean_no2, avg(O3_TECO) AS mean_o3,
         avg(co2_drymole) AS mean_co2, avg(ch4_drymole) AS mean_ch4
  FROM merged_series GROUP BY flightNumber
), b AS (
  SELECT flightNumber, count(*) AS n_bottles FROM tidy_lab_results GROUP BY flightNumber
)
SELECT w.flightNumber, make_timestamp(w.start_us) AS startDate, make_timestamp(w.end_us) AS endDate,
       (w.end_us - w.start_us) / 1e6 AS airborne_seconds, coalesce(s.n_buckets, 0) AS n_buckets,
       s.mean_no, s.mean_no2, s.mean_o3, s.mean_co2, s.mean_ch4, coalesce(b.n_bottles, 0) AS n_bottles
FROM flight_windows_us w JOIN flight_list fl ON fl.flightNumber = w.flightNumber AND fl.kind = 'science'
LEFT JOIN s ON s.flightNumber = w.flightNumber LEFT JOIN b ON b.flightNumber = w.flightNumber
