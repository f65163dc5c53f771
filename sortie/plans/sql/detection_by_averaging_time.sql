-- needs: nitrates_10hz_us
WITH m AS (
  SELECT flightNumber, spec, ms, b01 // (ms * 1000) AS b, CASE WHEN mr BETWEEN -1e6 AND 1e6 THEN mr END AS mr, u, lod
  FROM nitrates_10hz_us CROSS JOIN (SELECT unnest([100, 1000, 10000, 60000]) AS ms)
), a AS (
  SELECT flightNumber, spec, ms, avg(mr) AS mr, CASE WHEN count(u) = count(*) THEN sqrt(sum(u * u) / count(*)) END AS u, avg(lod) / sqrt(count(*)) AS lod
  FROM m GROUP BY flightNumber, spec, ms, b
)
SELECT flightNumber, spec, ms AS averaging_ms, count(*) AS n_buckets, count(mr - u < lod) AS n_known,
       count(*) FILTER (mr - u >= lod) AS n_detected,
       CASE WHEN count(mr - u < lod) > 0 THEN count(*) FILTER (mr - u >= lod) / count(mr - u < lod) END AS fraction,
       avg(u) FILTER ((mr - u < lod) IS NOT NULL) AS mean_u, avg(lod) FILTER ((mr - u < lod) IS NOT NULL) AS mean_lod
FROM a GROUP BY flightNumber, spec, ms
