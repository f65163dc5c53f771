-- needs: fgga_current
WITH r AS (
  SELECT DISTINCT flightNumber, epoch_us(date) AS us,
    CASE WHEN isnan(co2_drymole) THEN NULL ELSE co2_drymole END AS co2_drymole,
    CASE WHEN isnan(co2_flag) THEN NULL ELSE co2_flag END AS co2_flag,
    CASE WHEN isnan(co2_bias) THEN NULL ELSE co2_bias END AS co2_bias,
    CASE WHEN isnan(co2_uncert) THEN NULL ELSE co2_uncert END AS co2_uncert,
    CASE WHEN isnan(ch4_drymole) THEN NULL ELSE ch4_drymole END AS ch4_drymole,
    CASE WHEN isnan(ch4_flag) THEN NULL ELSE ch4_flag END AS ch4_flag,
    CASE WHEN isnan(ch4_bias) THEN NULL ELSE ch4_bias END AS ch4_bias,
    CASE WHEN isnan(ch4_uncert) THEN NULL ELSE ch4_uncert END AS ch4_uncert
  FROM fgga_current
)
SELECT flightNumber, make_timestamp(us - (us % 10000000)) AS date,
  avg(co2_drymole - co2_bias) AS co2_drymole, avg(co2_flag) AS co2_flag, avg(co2_bias) AS co2_bias, avg(co2_uncert) AS co2_uncert,
  avg(ch4_drymole - ch4_bias) AS ch4_drymole, avg(ch4_flag) AS ch4_flag, avg(ch4_bias) AS ch4_bias, avg(ch4_uncert) AS ch4_uncert
FROM r GROUP BY flightNumber, us - (us % 10000000)
