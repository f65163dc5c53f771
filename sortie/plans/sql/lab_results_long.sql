WITH b AS (SELECT DISTINCT * FROM bottle_results)
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'ethane' AS species, ethane_ppb_v AS value, ethane_uncertainty_ppb_v AS uncertainty, ethane_flag AS flag FROM b
UNION ALL
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'ethene' AS species, ethene_ppb_v AS value, ethene_uncertainty_ppb_v AS uncertainty, ethene_flag AS flag FROM b
UNION ALL
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'propane' AS species, propane_ppb_v AS value, propane_uncertainty_ppb_v AS uncertainty, propane_flag AS flag FROM b
UNION ALL
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'propene' AS species, propene_ppb_v AS value, propene_uncertainty_ppb_v AS uncertainty, propene_flag AS flag FROM b
UNION ALL
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'ethyne' AS species, ethyne_ppb_v AS value, ethyne_uncertainty_ppb_v AS uncertainty, ethyne_flag AS flag FROM b
UNION ALL
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'iso_butane' AS species, iso_butane_ppb_v AS value, iso_butane_uncertainty_ppb_v AS uncertainty, iso_butane_flag AS flag FROM b
UNION ALL
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'n_butane' AS species, n_butane_ppb_v AS value, n_butane_uncertainty_ppb_v AS uncertainty, n_butane_flag AS flag FROM b
UNION ALL
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'benzene' AS species, benzene_ppb_v AS value, benzene_uncertainty_ppb_v AS uncertainty, benzene_flag AS flag FROM b
UNION ALL
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'toluene' AS species, toluene_ppb_v AS value, toluene_uncertainty_ppb_v AS uncertainty, toluene_flag AS flag FROM b
UNION ALL
SELECT lower(regexp_replace(flight, '^\s+|\s+$', '', 'g')) AS flightNumber, swas_case, swas_bottle, make_timestamp(epoch_us(gc_date_time)) AS gc_date_time, make_timestamp(epoch_us(start_sample_date_time)) AS start_sample_date_time, 'isoprene' AS species, isoprene_ppb_v AS value, isoprene_uncertainty_ppb_v AS uncertainty, isoprene_flag AS flag FROM b
