-- needs: tidy_lab_results, merged_series
WITH b AS (
  SELECT t.*, fl.aircraft AS b_aircraft FROM tidy_lab_results t LEFT JOIN flight_list fl ON fl.flightNumber = t.flightNumber
), m AS (
  SELECT ms.*, fl.aircraft FROM merged_series ms JOIN flight_list fl ON fl.flightNumber = ms.flightNumber
)
SELECT b.start_sample_date_time, b.stop_sample_date_time, b.gc_date_time, b.comments, b.flightNumber, b.swas_case, b.swas_bottle, b.ethane, b.ethene, b.propane, b.propene, b.ethyne, b.iso_butane, b.n_butane, b.benzene, b.toluene, b.isoprene,
  avg(m.LAT_GIN) AS LAT_GIN,
  avg(m.LON_GIN) AS LON_GIN,
  avg(m.ALT_GIN) AS ALT_GIN,
  avg(m.PS_RVSM) AS PS_RVSM,
  avg(m.PS_RVSM_FLAG) AS PS_RVSM_FLAG,
  avg(m.TAT_ND_R) AS TAT_ND_R,
  avg(m.TAT_ND_R_FLAG) AS TAT_ND_R_FLAG,
  avg(m.O3_TECO) AS O3_TECO,
  avg(m.no_mr) AS no_mr,
  avg(m.no2_mr) AS no2_mr,
  avg(m.co2_drymole) AS co2_drymole,
  avg(m.ch4_drymole) AS ch4_drymole,
  avg(m.chl) AS chl,
  avg(m.nh4) AS nh4,
  avg(m.no3) AS no3,
  avg(m.org) AS org,
  avg(m.so4) AS so4,
  avg(m.mass_bc_ugm3) AS mass_bc_ugm3,
  avg(m.n_bc) AS n_bc
FROM b LEFT JOIN m ON m.aircraft = b.b_aircraft AND m.date BETWEEN b.start_sample_date_time AND b.stop_sample_date_time
GROUP BY b.start_sample_date_time, b.stop_sample_date_time, b.gc_date_time, b.comments, b.flightNumber, b.swas_case, b.swas_bottle, b.ethane, b.ethene, b.propane, b.propene, b.ethyne, b.iso_butane, b.n_butane, b.benzene, b.toluene, b.isoprene
