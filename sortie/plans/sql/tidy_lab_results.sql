WITH b AS (SELECT DISTINCT * FROM bottle_results)
SELECT make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time,
  make_timestamp(epoch_us(stop_sample_date_time)) AS stop_sample_date_time,
  make_timestamp(epoch_us(gc_date_time)) AS gc_date_time,
  comments, lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle,
  CASE WHEN ethane_flag = 0 THEN ethane_ppb_v END AS ethane,
  CASE WHEN ethene_flag = 0 THEN ethene_ppb_v END AS ethene,
  CASE WHEN propane_flag = 0 THEN propane_ppb_v END AS propane,
  CASE WHEN propene_flag = 0 THEN propene_ppb_v END AS propene,
  CASE WHEN ethyne_flag = 0 THEN ethyne_ppb_v END AS ethyne,
  CASE WHEN iso_butane_flag = 0 THEN iso_butane_ppb_v END AS iso_butane,
  CASE WHEN n_butane_flag = 0 THEN n_butane_ppb_v END AS n_butane,
  CASE WHEN benzene_flag = 0 THEN benzene_ppb_v END AS benzene,
  CASE WHEN toluene_flag = 0 THEN toluene_ppb_v END AS toluene,
  CASE WHEN isoprene_flag = 0 THEN isoprene_ppb_v END AS isoprene
FROM b
WHERE ethane_flag = 0 OR ethene_flag = 0 OR propane_flag = 0 OR propene_flag = 0 OR ethyne_flag = 0 OR iso_butane_flag = 0 OR n_butane_flag = 0 OR benzene_flag = 0 OR toluene_flag = 0 OR isoprene_flag = 0
