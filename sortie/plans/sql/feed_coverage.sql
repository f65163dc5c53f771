-- needs: merged_series
WITH c AS (
  SELECT flightNumber, count(*) AS n_buckets,
    count(*) FILTER (WHERE no_mr IS NOT NULL OR no2_mr IS NOT NULL) AS nitrates,
    count(*) FILTER (WHERE co2_drymole IS NOT NULL OR ch4_drymole IS NOT NULL) AS fgga,
    count(*) FILTER (WHERE chl IS NOT NULL OR nh4 IS NOT NULL OR no3 IS NOT NULL OR org IS NOT NULL OR so4 IS NOT NULL) AS ams,
    count(*) FILTER (WHERE mass_bc_ugm3 IS NOT NULL OR n_bc IS NOT NULL) AS sp2
  FROM merged_series GROUP BY flightNumber
)
SELECT flightNumber, 'nitrates' AS feed, n_buckets, nitrates AS n_with_data, nitrates / n_buckets AS fraction FROM c
UNION ALL SELECT flightNumber, 'fgga', n_buckets, fgga, fgga / n_buckets FROM c
UNION ALL SELECT flightNumber, 'ams', n_buckets, ams, ams / n_buckets FROM c
UNION ALL SELECT flightNumber, 'sp2', n_buckets, sp2, sp2 / n_buckets FROM c
