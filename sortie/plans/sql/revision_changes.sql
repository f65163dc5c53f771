WITH s AS (
  SELECT 'core' AS feed, 'LAT_GIN' AS variable, flightNumber, revision, date, unnest(LAT_GIN)::DOUBLE AS v, generate_subscripts(LAT_GIN, 1) AS i FROM (SELECT DISTINCT flightNumber, revision, date, LAT_GIN FROM core_samples)
  UNION ALL SELECT 'core' AS feed, 'LON_GIN' AS variable, flightNumber, revision, date, unnest(LON_GIN)::DOUBLE AS v, generate_subscripts(LON_GIN, 1) AS i FROM (SELECT DISTINCT flightNumber, revision, date, LON_GIN FROM core_samples)
  UNION ALL SELECT 'core' AS feed, 'ALT_GIN' AS variable, flightNumber, revision, date, unnest(ALT_GIN)::DOUBLE AS v, generate_subscripts(ALT_GIN, 1) AS i FROM (SELECT DISTINCT flightNumber, revision, date, ALT_GIN FROM core_samples)
  UNION ALL SELECT 'core' AS feed, 'PS_RVSM' AS variable, flightNumber, revision, date, unnest(PS_RVSM)::DOUBLE AS v, generate_subscripts(PS_RVSM, 1) AS i FROM (SELECT DISTINCT flightNumber, revision, date, PS_RVSM FROM core_samples)
  UNION ALL SELECT 'core' AS feed, 'PS_RVSM_FLAG' AS variable, flightNumber, revision, date, unnest(PS_RVSM_FLAG)::DOUBLE AS v, generate_subscripts(PS_RVSM_FLAG, 1) AS i FROM (SELECT DISTINCT flightNumber, revision, date, PS_RVSM_FLAG FROM core_samples)
  UNION ALL SELECT 'core' AS feed, 'TAT_ND_R' AS variable, flightNumber, revision, date, unnest(TAT_ND_R)::DOUBLE AS v, generate_subscripts(TAT_ND_R, 1) AS i FROM (SELECT DISTINCT flightNumber, revision, date, TAT_ND_R FROM core_samples)
  UNION ALL SELECT 'core' AS feed, 'TAT_ND_R_FLAG' AS variable, flightNumber, revision, date, unnest(TAT_ND_R_FLAG)::DOUBLE AS v, generate_subscripts(TAT_ND_R_FLAG, 1) AS i FROM (SELECT DISTINCT flightNumber, revision, date, TAT_ND_R_FLAG FROM core_samples)
  UNION ALL SELECT DISTINCT 'core', 'O3_TECO', flightNumber, revision, date, O3_TECO, 1 FROM core_samples
  UNION ALL SELECT DISTINCT 'core', 'RH_LIQ', flightNumber, revision, date, RH_LIQ, 1 FROM core_samples
  UNION ALL SELECT DISTINCT 'nitrates', name, flightNumber, revision, date, value, 1 FROM nitrate_samples
  UNION ALL SELECT DISTINCT 'fgga', 'co2_drymole', flightNumber, revision, date, co2_drymole, 1 FROM fgga_samples
  UNION ALL SELECT DISTINCT 'fgga', 'co2_flag', flightNumber, revision, date, co2_flag, 1 FROM fgga_samples
  UNION ALL SELECT DISTINCT 'fgga', 'co2_bias', flightNumber, revision, date, co2_bias, 1 FROM fgga_samples
  UNION ALL SELECT DISTINCT 'fgga', 'co2_uncert', flightNumber, revision, date, co2_uncert, 1 FROM fgga_samples
  UNION ALL SELECT DISTINCT 'fgga', 'ch4_drymole', flightNumber, revision, date, ch4_drymole, 1 FROM fgga_samples
  UNION ALL SELECT DISTINCT 'fgga', 'ch4_flag', flightNumber, revision, date, ch4_flag, 1 FROM fgga_samples
  UNION ALL SELECT DISTINCT 'fgga', 'ch4_bias', flightNumber, revision, date, ch4_bias, 1 FROM fgga_samples
  UNION ALL SELECT DISTINCT 'fgga', 'ch4_uncert', flightNumber, revision, date, ch4_uncert, 1 FROM fgga_samples
), k AS (
  SELECT feed, flightNumber, revision, row_number() OVER (PARTITION BY feed, flightNumber ORDER BY revision DESC) AS place
  FROM (SELECT DISTINCT 'core' AS feed, flightNumber, revision FROM core_samples
        UNION ALL SELECT DISTINCT 'nitrates', flightNumber, revision FROM nitrate_samples
        UNION ALL SELECT DISTINCT 'fgga', flightNumber, revision FROM fgga_samples)
), two AS (
  SELECT o.feed, o.flightNumber, o.revision AS old_revision, n.revision AS new_revision
  FROM k o JOIN k n ON n.feed = o.feed AND n.flightNumber = o.flightNumber AND n.place = 1 AND o.place = 2
), w AS (
  SELECT two.feed, two.flightNumber, old_revision, new_revision, variable, date, i,
         max(CASE WHEN revision = old_revision AND NOT isnan(v) THEN v END) AS o,
         max(CASE WHEN revision = new_revision AND NOT isnan(v) THEN v END) AS n
  FROM two JOIN s ON s.feed = two.feed AND s.flightNumber = two.flightNumber AND s.revision IN (old_revision, new_revision)
  GROUP BY ALL
)
SELECT flightNumber, feed, variable, old_revision, new_revision, count(o) AS n_old, count(n) AS n_new, count(n - o) AS n_both,
       count(*) FILTER (n <> o) AS n_changed, avg(n - o) AS mean_change, max(abs(n - o)) AS max_abs_change
FROM w GROUP BY ALL
