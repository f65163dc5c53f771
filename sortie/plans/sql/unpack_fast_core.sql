-- needs: core_current
WITH r AS (
  SELECT DISTINCT flightNumber, epoch_us(date) AS us, LAT_GIN, LON_GIN, ALT_GIN, PS_RVSM, PS_RVSM_FLAG, TAT_ND_R, TAT_ND_R_FLAG
  FROM core_current
), s AS (
  SELECT *, unnest(range(0, greatest(coalesce(len(LAT_GIN), 0), coalesce(len(LON_GIN), 0), coalesce(len(ALT_GIN), 0),
                                     coalesce(len(PS_RVSM), 0), coalesce(len(PS_RVSM_FLAG), 0), coalesce(len(TAT_ND_R), 0),
                                     coalesce(len(TAT_ND_R_FLAG), 0)))) AS j
  FROM r
)
SELECT flightNumber, make_timestamp(us + j * 31250) AS date,
  CASE WHEN isnan(LAT_GIN[j + 1]) THEN NULL ELSE LAT_GIN[j + 1]::DOUBLE END AS LAT_GIN,
  CASE WHEN isnan(LON_GIN[j + 1]) THEN NULL ELSE LON_GIN[j + 1]::DOUBLE END AS LON_GIN,
  CASE WHEN isnan(ALT_GIN[j + 1]) THEN NULL ELSE ALT_GIN[j + 1]::DOUBLE END AS ALT_GIN,
  CASE WHEN isnan(PS_RVSM[j + 1]) THEN NULL ELSE PS_RVSM[j + 1]::DOUBLE END AS PS_RVSM,
  CASE WHEN isnan(PS_RVSM_FLAG[j + 1]) THEN NULL ELSE PS_RVSM_FLAG[j + 1]::DOUBLE END AS PS_RVSM_FLAG,
  CASE WHEN isnan(TAT_ND_R[j + 1]) THEN NULL ELSE TAT_ND_R[j + 1]::DOUBLE END AS TAT_ND_R,
  CASE WHEN isnan(TAT_ND_R_FLAG[j + 1]) THEN NULL ELSE TAT_ND_R_FLAG[j + 1]::DOUBLE END AS TAT_ND_R_FLAG
FROM s
