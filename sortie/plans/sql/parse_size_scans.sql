WITH s AS (
  SELECT path, line_no, line FROM instrument_text
  WHERE NOT contains(regexp_extract(path, '[^/]*$'), 'AMS') AND NOT contains(regexp_extract(path, '[^/]*$'), 'SP2')
), b AS (
  SELECT s.path, s.line_no, s.line,
    (SELECT count(*) FROM s s2 WHERE s2.path = s.path AND s2.line = '' AND s2.line_no < s.line_no) + 1 AS block,
    coalesce((SELECT max(s2.line_no) FROM s s2 WHERE s2.path = s.path AND s2.line = '' AND s2.line_no < s.line_no) + 1, 1) AS header
  FROM s WHERE s.line <> ''
), v AS (
  SELECT path, block, line_no - header AS scan,
    list_transform(string_split(line, ','),
      lambda x: CASE WHEN trim(x) IN ('', 'NaN', 'NA') THEN NULL ELSE TRY_CAST(trim(x) AS DOUBLE) END) AS vals
  FROM b WHERE line_no - header >= 1
), g AS (
  SELECT path, scan,
    max(CASE WHEN block = 1 THEN vals END) AS diameters,
    max(CASE WHEN block = 2 THEN vals END) AS counts,
    max(CASE WHEN block = 3 THEN vals END) AS tt
  FROM v GROUP BY path, scan
)
SELECT path, scan, tt[1] AS seconds_since_midnight, tt[2] AS total, diameters, counts
FROM g
WHERE counts IS NOT NULL AND len(list_filter(counts, lambda x: x IS NULL)) = 0
  AND len(counts) >= coalesce(len(diameters), 0)
