WITH named AS (
  SELECT regexp_extract(path, '[^/]*$') AS fn FROM file_listing
), parsed AS (
  SELECT lower(regexp_extract(fn, '^(.+)_(\d{8})_r(\d+)_([^.]+)\.(.+)$', 4)) AS flightNumber,
         regexp_extract(fn, '^(.+)_(\d{8})_r(\d+)_([^.]+)\.(.+)$', 1) || '.' ||
           regexp_extract(fn, '^(.+)_(\d{8})_r(\d+)_([^.]+)\.(.+)$', 5) AS fileType,
         TRY_CAST(regexp_extract(fn, '^(.+)_(\d{8})_r(\d+)_([^.]+)\.(.+)$', 3) AS BIGINT) AS revision
  FROM named
), listed AS (
  SELECT flightNumber, CASE fileType WHEN 'core.nc' THEN 'core' WHEN 'core-nitrates.nc' THEN 'nitrates' WHEN 'fgga.na' THEN 'fgga' END AS feed,
         max(revision) AS listed_revision
  FROM parsed WHERE fileType IN ('core.nc', 'core-nitrates.nc', 'fgga.na') GROUP BY 1, 2
), decoded AS (
  SELECT flightNumber, 'core' AS feed, max(revision) AS decoded_revision,
         count(*) FILTER (WHERE revision = (SELECT max(revision) FROM core_samples x WHERE x.flightNumber = t.flightNumber)) AS n_current,
         count(*) FILTER (WHERE revision < (SELECT max(revision) FROM core_samples x WHERE x.flightNumber = t.flightNumber)) AS n_older
  FROM core_samples t GROUP BY flightNumber
  UNION ALL
  SELECT flightNumber, 'nitrates' AS feed, max(revision) AS decoded_revision,
         count(*) FILTER (WHERE revision = (SELECT max(revision) FROM nitrate_samples x WHERE x.flightNumber = t.flightNumber)) AS n_current,
         count(*) FILTER (WHERE revision < (SELECT max(revision) FROM nitrate_samples x WHERE x.flightNumber = t.flightNumber)) AS n_older
  FROM nitrate_samples t GROUP BY flightNumber
  UNION ALL
  SELECT flightNumber, 'fgga' AS feed, max(revision) AS decoded_revision,
         count(*) FILTER (WHERE revision = (SELECT max(revision) FROM fgga_samples x WHERE x.flightNumber = t.flightNumber)) AS n_current,
         count(*) FILTER (WHERE revision < (SELECT max(revision) FROM fgga_samples x WHERE x.flightNumber = t.flightNumber)) AS n_older
  FROM fgga_samples t GROUP BY flightNumber
)
SELECT coalesce(l.flightNumber, d.flightNumber) AS flightNumber, coalesce(l.feed, d.feed) AS feed,
       l.listed_revision, d.decoded_revision, coalesce(d.n_current, 0) AS n_current, coalesce(d.n_older, 0) AS n_older,
       coalesce(l.listed_revision = d.decoded_revision, false) AS agree
FROM listed l FULL OUTER JOIN decoded d ON l.flightNumber = d.flightNumber AND l.feed = d.feed
