-- needs: nitrates_10hz_us
WITH m AS (
  SELECT flightNumber, b01 - (b01 % 10000000) AS b, spec,
         CASE WHEN mr BETWEEN -1e6 AND 1e6 THEN mr END AS mr,
         CASE WHEN u > 0 THEN 1.0 / (u * u) END AS w
  FROM nitrates_10hz_us
)
SELECT flightNumber, make_timestamp(b) AS date, spec,
       CASE WHEN count(w * mr) = count(*) AND sum(w) <> 0 THEN sum(w * mr) / sum(w) END AS mrw,
       CASE WHEN sum(w) <> 0 THEN sqrt(1.0 / sum(w)) END AS u_mrw
FROM m GROUP BY flightNumber, b, spec
