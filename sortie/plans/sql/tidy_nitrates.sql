-- needs: nitrates_10hz_us
WITH m AS (
  SELECT flightNumber, b01 - (b01 % 10000000) AS b, spec,
         CASE WHEN mr BETWEEN -1e6 AND 1e6 THEN mr END AS mr, u, lod
  FROM nitrates_10hz_us
), a AS (
  SELECT flightNumber, b, spec, avg(mr) AS mr,
         CASE WHEN count(u) = count(*) THEN sqrt(sum(u * u) / count(*)) END AS u,
         avg(lod) / sqrt(count(*)) AS lod
  FROM m GROUP BY flightNumber, b, spec
)
SELECT flightNumber, make_timestamp(b) AS date,
       max(CASE WHEN spec = 'no' THEN mr END) AS no_mr,
       max(CASE WHEN spec = 'no' THEN u END) AS no_u,
       max(CASE WHEN spec = 'no' THEN lod END) AS no_lod,
       max(CASE WHEN spec = 'no2' THEN mr END) AS no2_mr,
       max(CASE WHEN spec = 'no2' THEN u END) AS no2_u,
       max(CASE WHEN spec = 'no2' THEN lod END) AS no2_lod
FROM a GROUP BY flightNumber, b
