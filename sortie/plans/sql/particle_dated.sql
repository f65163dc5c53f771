-- needs: particle_samples, flight_windows_us
-- private: particle lines made wide, dated from the claimed flight's day, with every true flight (left)
WITH wide AS (
  SELECT path, line_no, type, min(claimedFlight) AS claimedFlight, any_value(seconds_since_midnight) AS secs,
    max(CASE WHEN name = 'chl' THEN value END) AS chl, max(CASE WHEN name = 'nh4' THEN value END) AS nh4,
    max(CASE WHEN name = 'no3' THEN value END) AS no3, max(CASE WHEN name = 'org' THEN value END) AS org,
    max(CASE WHEN name = 'so4' THEN value END) AS so4,
    max(CASE WHEN name = 'mass_bc_ugm3' THEN value END) AS mass_bc_ugm3, max(CASE WHEN name = 'n_bc' THEN value END) AS n_bc
  FROM particle_samples GROUP BY path, line_no, type
), dated AS (
  SELECT wd.*, fl.aircraft, w.day_us + CAST(round(wd.secs * 1000000) AS BIGINT) AS us
  FROM wide wd
  LEFT JOIN flight_windows_us w ON w.flightNumber = wd.claimedFlight
  LEFT JOIN flight_list fl ON fl.flightNumber = wd.claimedFlight
)
SELECT d.*, t.flightNumber
FROM dated d
LEFT JOIN (SELECT w.*, fl.aircraft FROM flight_windows_us w JOIN flight_list fl ON fl.flightNumber = w.flightNumber) t
  ON t.aircraft = d.aircraft AND d.us BETWEEN t.start_us AND t.end_us
