-- needs: nitrate_current
WITH r AS (
  SELECT DISTINCT flightNumber, epoch_us(date) AS us, name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM nitrate_current WHERE regexp_matches(name, '^(no2?)_(mr|u|lod|flag)$')
), t AS (
  SELECT flightNumber, us, regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 1) AS spec,
    max(CASE WHEN regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 2) = 'mr' THEN value END) AS mr,
    max(CASE WHEN regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 2) = 'u' THEN value END) AS u,
    max(CASE WHEN regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 2) = 'lod' THEN value END) AS lod,
    max(CASE WHEN regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 2) = 'flag' THEN value END) AS flag
  FROM r GROUP BY flightNumber, us, regexp_extract(name, '^(no2?)_(mr|u|lod|flag)$', 1)
)
SELECT flightNumber, spec, count(*) AS n_ticks,
  count(*) FILTER (WHERE flag = 0) AS n_flag0, count(*) FILTER (WHERE flag = 1) AS n_flag1,
  count(*) FILTER (WHERE flag = 2) AS n_flag2, count(*) FILTER (WHERE flag = 3) AS n_flag3,
  count(*) FILTER (WHERE mr < -1e6 OR mr > 1e6) AS n_spike,
  count(*) FILTER (WHERE mr IS NULL) AS n_null_mr, count(*) FILTER (WHERE u IS NULL) AS n_null_u,
  count(*) FILTER (WHERE lod IS NULL) AS n_null_lod
FROM t GROUP BY flightNumber, spec
