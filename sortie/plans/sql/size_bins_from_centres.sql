-- needs: parse_size_scans
WITH f AS (
  SELECT path, arg_min(diameters, scan) AS d FROM parse_size_scans GROUP BY path
), c AS (
  SELECT path, k, log10(d[k]) AS c, len(d) AS m, list_max(list_transform(d, lambda x: log10(x))) AS cmax
  FROM f, range(1, len(d) + 1) AS r(k)
), w AS (
  SELECT *, lag(c) OVER (PARTITION BY path ORDER BY k) AS cp, lead(c) OVER (PARTITION BY path ORDER BY k) AS cn FROM c
)
SELECT path, k AS bin,
  CASE WHEN k = 1 THEN 0.0 ELSE (cp + c) / 2 END AS diameter_start,
  CASE WHEN k = m THEN 2 * cmax ELSE (c + cn) / 2 END AS diameter_end
FROM w
