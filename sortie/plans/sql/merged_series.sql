-- needs: core_10s, tidy_nitrates, fgga_10s, tidy_ams, tidy_sp2
SELECT c.flightNumber, c.date, c.LAT_GIN, c.LON_GIN, c.ALT_GIN, c.PS_RVSM, c.PS_RVSM_FLAG, c.TAT_ND_R, c.TAT_ND_R_FLAG,
       c.O3_TECO, c.RH_LIQ, n.no_mr, n.no_u, n.no_lod, n.no2_mr, n.no2_u, n.no2_lod,
       g.co2_drymole, g.co2_flag, g.co2_bias, g.co2_uncert, g.ch4_drymole, g.ch4_flag, g.ch4_bias, g.ch4_uncert,
       a.chl, a.nh4, a.no3, a.org, a.so4, s.mass_bc_ugm3, s.n_bc
FROM core_10s c
LEFT JOIN tidy_nitrates n ON n.flightNumber = c.flightNumber AND n.date = c.date
LEFT JOIN fgga_10s g ON g.flightNumber = c.flightNumber AND g.date = c.date
LEFT JOIN tidy_ams a ON a.flightNumber = c.flightNumber AND a.date = c.date
LEFT JOIN tidy_sp2 s ON s.flightNumber = c.flightNumber AND s.date = c.date
