-- needs: nitrate_current, flight_windows_us
-- private: quality-filtered 0.1 s nitrate means, bucket in epoch microseconds
WITH r AS (
  SELECT DISTINCT n.flightNumber, epoch_us(n.date) AS us, n.name,
         CASE WHEN isnan(n.value) THEN NULL ELSE n.value END AS value
  FROM nitrate_current n JOIN flight_windows_us w ON w.flightNumber = n.flightNumber
  WHERE epoch_us(n.date) BETWEEN w.start_us AND w.end_us
), t AS (
  SELECT flightNumber, us, regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 1) AS spec,
         max(CASE WHEN regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 2) = 'mr' THEN value END) AS mr,
         max(CASE WHEN regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 2) = 'u' THEN value END) AS u,
         max(CASE WHEN regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 2) = 'lod' THEN value END) AS lod,
         max(CASE WHEN regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 2) = 'flag' THEN value END) AS flag
  FROM r WHERE regexp_matches(name, '^(no2?)_(mr|u|lod|flag)$')
  GROUP BY flightNumber, us, regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 1)
)
SELECT flightNumber, us - (us % 100000) AS b01, spec, avg(mr) AS mr, avg(u) AS u, avg(lod) AS lod
FROM t WHERE flag IN (0, 1, 2)
GROUP BY flightNumber, us - (us % 100000), spec
