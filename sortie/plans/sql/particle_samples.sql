-- needs: particle_files
WITH lines AS (
  SELECT f.path, i.line_no, f.type, f.claimedFlight AS fileFlight, f.names, string_split(i.line, ',') AS vals
  FROM instrument_text i JOIN particle_files f ON f.path = i.path
  WHERE i.line_no > 1 AND i.line <> '' AND f.type IN ('AMS', 'SP2')
), cells AS (
  SELECT path, line_no, type, fileFlight, names[k] AS name, vals[k] AS raw, k
  FROM lines, range(1, len(names) + 1) AS r(k)
), secs AS (
  SELECT path, line_no, min_by(raw, k) AS raw FROM cells WHERE contains(name, 'secs') GROUP BY path, line_no
)
SELECT c.path, c.line_no, c.type,
  CASE WHEN c.type = 'AMS' THEN trim(regexp_extract(c.name, '^[^_]*_(.*)$', 1)) ELSE c.fileFlight END AS claimedFlight,
  CASE WHEN s.raw IS NULL OR trim(s.raw) IN ('', 'NaN', 'NA') THEN NULL ELSE TRY_CAST(trim(s.raw) AS DOUBLE) END AS seconds_since_midnight,
  CASE WHEN c.type = 'AMS' THEN split_part(c.name, '_', 1) ELSE c.name END AS name,
  CASE WHEN c.raw IS NULL OR trim(c.raw) IN ('', 'NaN', 'NA') THEN NULL ELSE TRY_CAST(trim(c.raw) AS DOUBLE) END AS value
FROM cells c LEFT JOIN secs s ON s.path = c.path AND s.line_no = c.line_no
WHERE NOT contains(c.name, 'secs')
