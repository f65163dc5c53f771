-- private: raw particle files with type, claimed flight and cleaned header names
WITH f AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS fileName, line AS header
  FROM instrument_text WHERE line_no = 1
)
SELECT path, fileName,
  CASE WHEN contains(fileName, 'AMS') THEN 'AMS' WHEN contains(fileName, 'SP2') THEN 'SP2' ELSE 'SMPS' END AS type,
  lower(trim(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(fileName, 'AMS', ''), 'SP2', ''), 'export', ''), '\.csv', ''), '_', ''))) AS claimedFlight,
  header,
  list_transform(string_split(header, ','), lambda x: lower(trim(regexp_replace(x, '_export', '', 'gi')))) AS names
FROM f
