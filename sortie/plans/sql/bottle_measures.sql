-- needs: bottle_regions
SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, name,
       CASE WHEN name IN ('ethane', 'ethene', 'propane', 'propene', 'ethyne', 'iso_butane', 'n_butane', 'benzene', 'toluene', 'isoprene') THEN 'voc' ELSE 'other' END AS type, value
FROM (SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region,
             ethane, ethene, propane, propene, ethyne, iso_butane, n_butane, benzene, toluene, isoprene,
             PS_RVSM, PS_RVSM_FLAG, TAT_ND_R, TAT_ND_R_FLAG, O3_TECO, no_mr, no2_mr, co2_drymole, ch4_drymole, chl, nh4, no3, org, so4, mass_bc_ugm3, n_bc FROM bottle_regions)
UNPIVOT INCLUDE NULLS (value FOR name IN (ethane, ethene, propane, propene, ethyne, iso_butane, n_butane, benzene, toluene, isoprene,
             PS_RVSM, PS_RVSM_FLAG, TAT_ND_R, TAT_ND_R_FLAG, O3_TECO, no_mr, no2_mr, co2_drymole, ch4_drymole, chl, nh4, no3, org, so4, mass_bc_ugm3, n_bc))
