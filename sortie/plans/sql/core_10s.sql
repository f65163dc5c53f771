-- needs: core_current, flight_windows_us
WITH r AS (
  SELECT DISTINCT c.flightNumber, epoch_us(c.date) AS us, LAT_GIN, LON_GIN, ALT_GIN, PS_RVSM, PS_RVSM_FLAG, TAT_ND_R, TAT_ND_R_FLAG,
         CASE WHEN isnan(O3_TECO) THEN NULL ELSE O3_TECO END AS O3_TECO,
         CASE WHEN isnan(RH_LIQ) THEN NULL ELSE RH_LIQ END AS RH_LIQ
  FROM core_current c JOIN flight_windows_us w ON w.flightNumber = c.flightNumber
  WHERE epoch_us(c.date) BETWEEN w.start_us AND w.end_us
), s AS (
  SELECT *, unnest(range(0, greatest(coalesce(len(LAT_GIN), 0), coalesce(len(LON_GIN), 0), coalesce(len(ALT_GIN), 0),
                                     coalesce(len(PS_RVSM), 0), coalesce(len(PS_RVSM_FLAG), 0), coalesce(len(TAT_ND_R), 0),
                                     coalesce(len(TAT_ND_R_FLAG), 0)))) AS j
  FROM r
), v AS (
  SELECT flightNumber, (us + j * 31250) - ((us + j * 31250) % 10000000) AS b,
    CASE WHEN isnan(LAT_GIN[j + 1]) THEN NULL ELSE LAT_GIN[j + 1]::DOUBLE END AS LAT_GIN,
    CASE WHEN isnan(LON_GIN[j + 1]) THEN NULL ELSE LON_GIN[j + 1]::DOUBLE END AS LON_GIN,
    CASE WHEN isnan(ALT_GIN[j + 1]) THEN NULL ELSE ALT_GIN[j + 1]::DOUBLE END AS ALT_GIN,
    CASE WHEN isnan(PS_RVSM[j + 1]) THEN NULL ELSE PS_RVSM[j + 1]::DOUBLE END AS PS_RVSM,
    CASE WHEN isnan(PS_RVSM_FLAG[j + 1]) THEN NULL ELSE PS_RVSM_FLAG[j + 1]::DOUBLE END AS PS_RVSM_FLAG,
    CASE WHEN isnan(TAT_ND_R[j + 1]) THEN NULL ELSE TAT_ND_R[j + 1]::DOUBLE END AS TAT_ND_R,
    CASE WHEN isnan(TAT_ND_R_FLAG[j + 1]) THEN NULL ELSE TAT_ND_R_FLAG[j + 1]::DOUBLE END AS TAT_ND_R_FLAG
  FROM s
), fast AS (
  SELECT flightNumber, b, avg(LAT_GIN) AS LAT_GIN, avg(LON_GIN) AS LON_GIN, avg(ALT_GIN) AS ALT_GIN, avg(PS_RVSM) AS PS_RVSM,
         avg(PS_RVSM_FLAG) AS PS_RVSM_FLAG, avg(TAT_ND_R) AS TAT_ND_R, avg(TAT_ND_R_FLAG) AS TAT_ND_R_FLAG
  FROM v GROUP BY flightNumber, b
), slow AS (
  SELECT flightNumber, us - (us % 10000000) AS b, avg(O3_TECO) AS O3_TECO, avg(RH_LIQ) AS RH_LIQ
  FROM r GROUP BY flightNumber, us - (us % 10000000)
)
SELECT f.flightNumber, make_timestamp(f.b) AS date, f.LAT_GIN, f.LON_GIN, f.ALT_GIN, f.PS_RVSM, f.PS_RVSM_FLAG, f.TAT_ND_R,
       f.TAT_ND_R_FLAG, s.O3_TECO, s.RH_LIQ
FROM fast f LEFT JOIN slow s ON s.flightNumber = f.flightNumber AND s.b = f.b
