-- private: gnomonic frame (centre and east/north axes) of every region ring
WITH v AS (
  SELECT region, vertex, lat, lon,
         cos(radians(lat)) * cos(radians(lon)) AS x, cos(radians(lat)) * sin(radians(lon)) AS y, sin(radians(lat)) AS z,
         row_number() OVER (PARTITION BY region ORDER BY vertex) AS k,
         count(*) OVER (PARTITION BY region) AS n
  FROM region_vertices
), ends AS (
  SELECT region, max(CASE WHEN k = 1 THEN lat END) AS lat1, max(CASE WHEN k = 1 THEN lon END) AS lon1,
         max(CASE WHEN k = n THEN lat END) AS latn, max(CASE WHEN k = n THEN lon END) AS lonn
  FROM v GROUP BY region
), c0 AS (
  SELECT v.region, sum(v.x) AS sx, sum(v.y) AS sy, sum(v.z) AS sz
  FROM v JOIN ends e ON e.region = v.region
  WHERE NOT (v.k = v.n AND v.n > 1 AND e.lat1 = e.latn AND e.lon1 = e.lonn)
  GROUP BY v.region
), c AS (
  SELECT region, sx / sqrt(sx * sx + sy * sy + sz * sz) AS cx, sy / sqrt(sx * sx + sy * sy + sz * sz) AS cy,
         sz / sqrt(sx * sx + sy * sy + sz * sz) AS cz
  FROM c0
), b AS (
  SELECT region, cx, cy, cz, -cy / sqrt(cx * cx + cy * cy) AS ex, cx / sqrt(cx * cx + cy * cy) AS ey, 0.0 AS ez FROM c
)
SELECT region, cx, cy, cz, ex, ey, ez, cy * ez - cz * ey AS nx, cz * ex - cx * ez AS ny, cx * ey - cy * ex AS nz FROM b
