-- needs: flight_windows_us
WITH named AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS fn FROM file_listing
), parsed AS (
  SELECT path,
         lower(regexp_extract(fn, '^(.+)_(\d{8})_r(\d+)_([^.]+)\.(.+)$', 4)) AS flightNumber,
         regexp_extract(fn, '^(.+)_(\d{8})_r(\d+)_([^.]+)\.(.+)$', 1) || '.' ||
           regexp_extract(fn, '^(.+)_(\d{8})_r(\d+)_([^.]+)\.(.+)$', 5) AS fileType,
         TRY_CAST(regexp_extract(fn, '^(.+)_(\d{8})_r(\d+)_([^.]+)\.(.+)$', 3) AS BIGINT) AS revision
  FROM named
)
SELECT p.path, p.flightNumber, p.fileType, p.revision,
       make_timestamp(w.start_us) AS startDate,
       make_timestamp(w.end_us) AS endDate,
       make_timestamp(w.day_us) AS dateOfFlight
FROM parsed p
LEFT JOIN flight_windows_us w ON w.flightNumber = p.flightNumber
WHERE p.revision = (SELECT max(q.revision) FROM parsed q
                    WHERE q.flightNumber = p.flightNumber AND q.fileType = p.fileType)
