WITH d AS (
  SELECT flightNumber, date, revision, count(*) AS copies, any_value(LAT_GIN) AS LAT_GIN, any_value(LON_GIN) AS LON_GIN,
         any_value(ALT_GIN) AS ALT_GIN, any_value(PS_RVSM) AS PS_RVSM, any_value(PS_RVSM_FLAG) AS PS_RVSM_FLAG,
         any_value(TAT_ND_R) AS TAT_ND_R, any_value(TAT_ND_R_FLAG) AS TAT_ND_R_FLAG, any_value(O3_TECO) AS O3_TECO
  FROM core_samples GROUP BY flightNumber, date, revision
), m AS (
  SELECT flightNumber, max(revision) AS newest FROM core_samples GROUP BY flightNumber
), r AS (
  SELECT d.*, d.revision = m.newest AS cur FROM d JOIN m ON m.flightNumber = d.flightNumber
)
SELECT flightNumber,
  sum(copies)::BIGINT AS n_rows,
  sum(copies - 1)::BIGINT AS n_repeats,
  sum(CASE WHEN NOT cur THEN copies ELSE 0 END)::BIGINT AS n_old,
  count(*) FILTER (WHERE cur AND (LAT_GIN IS NULL OR LON_GIN IS NULL OR ALT_GIN IS NULL OR PS_RVSM IS NULL OR PS_RVSM_FLAG IS NULL OR TAT_ND_R IS NULL OR TAT_ND_R_FLAG IS NULL)) AS n_null_arrays,
  count(*) FILTER (WHERE cur AND ((LAT_GIN IS NOT NULL AND len(LAT_GIN) <> 32) OR (LON_GIN IS NOT NULL AND len(LON_GIN) <> 32) OR (ALT_GIN IS NOT NULL AND len(ALT_GIN) <> 32) OR (PS_RVSM IS NOT NULL AND len(PS_RVSM) <> 32) OR (PS_RVSM_FLAG IS NOT NULL AND len(PS_RVSM_FLAG) <> 32) OR (TAT_ND_R IS NOT NULL AND len(TAT_ND_R) <> 32) OR (TAT_ND_R_FLAG IS NOT NULL AND len(TAT_ND_R_FLAG) <> 32))) AS n_short,
  sum(CASE WHEN cur THEN coalesce(len(list_filter(LAT_GIN, lambda x: x IS NULL OR isnan(x))), 0) + coalesce(len(list_filter(LON_GIN, lambda x: x IS NULL OR isnan(x))), 0) + coalesce(len(list_filter(ALT_GIN, lambda x: x IS NULL OR isnan(x))), 0) + coalesce(len(list_filter(PS_RVSM, lambda x: x IS NULL OR isnan(x))), 0) + coalesce(len(list_filter(PS_RVSM_FLAG, lambda x: x IS NULL OR isnan(x))), 0) + coalesce(len(list_filter(TAT_ND_R, lambda x: x IS NULL OR isnan(x))), 0) + coalesce(len(list_filter(TAT_ND_R_FLAG, lambda x: x IS NULL OR isnan(x))), 0) ELSE 0 END)::BIGINT AS n_nan_samples,
  sum(CASE WHEN cur THEN coalesce(len(list_filter(ALT_GIN, lambda x: x IS NOT NULL AND NOT isnan(x) AND (x < -500 OR x > 20000))), 0) ELSE 0 END)::BIGINT AS n_alt_spikes,
  count(*) FILTER (WHERE cur AND (O3_TECO IS NULL OR isnan(O3_TECO))) AS n_null_o3
FROM r GROUP BY flightNumber
