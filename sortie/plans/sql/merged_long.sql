-- needs: merged_series
SELECT flightNumber, date, 'LAT_GIN' AS name, LAT_GIN AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'LON_GIN' AS name, LON_GIN AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'ALT_GIN' AS name, ALT_GIN AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'PS_RVSM' AS name, PS_RVSM AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'PS_RVSM_FLAG' AS name, PS_RVSM_FLAG AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'TAT_ND_R' AS name, TAT_ND_R AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'TAT_ND_R_FLAG' AS name, TAT_ND_R_FLAG AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'O3_TECO' AS name, O3_TECO AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'RH_LIQ' AS name, RH_LIQ AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'no_mr' AS name, no_mr AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'no_u' AS name, no_u AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'no_lod' AS name, no_lod AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'no2_mr' AS name, no2_mr AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'no2_u' AS name, no2_u AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'no2_lod' AS name, no2_lod AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'co2_drymole' AS name, co2_drymole AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'co2_flag' AS name, co2_flag AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'co2_bias' AS name, co2_bias AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'co2_uncert' AS name, co2_uncert AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'ch4_drymole' AS name, ch4_drymole AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'ch4_flag' AS name, ch4_flag AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'ch4_bias' AS name, ch4_bias AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'ch4_uncert' AS name, ch4_uncert AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'chl' AS name, chl AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'nh4' AS name, nh4 AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'no3' AS name, no3 AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'org' AS name, org AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'so4' AS name, so4 AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'mass_bc_ugm3' AS name, mass_bc_ugm3 AS value FROM merged_series
UNION ALL
SELECT flightNumber, date, 'n_bc' AS name, n_bc AS value FROM merged_series
