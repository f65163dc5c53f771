SELECT path, regexp_extract(path, '[^/]*$') AS fileName,
  CASE WHEN contains(regexp_extract(path, '[^/]*$'), 'AMS') THEN 'AMS'
       WHEN contains(regexp_extract(path, '[^/]*$'), 'SP2') THEN 'SP2' ELSE 'SMPS' END AS type,
  lower(trim(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(path, '[^/]*$'), 'AMS', ''), 'SP2', ''), 'export', ''), '\.csv', ''), '_', ''))) AS claimedFlight,
  max(CASE WHEN line_no = 1 THEN line END) AS header,
  count(*) AS n_lines,
  count(*) FILTER (WHERE line = '') AS n_blank
FROM instrument_text GROUP BY path
