-- needs: region_frames
-- private: ring edges projected into each region's gnomonic plane
WITH v AS (
  SELECT region, cos(radians(lat)) * cos(radians(lon)) AS x, cos(radians(lat)) * sin(radians(lon)) AS y, sin(radians(lat)) AS z,
         row_number() OVER (PARTITION BY region ORDER BY vertex) AS k
  FROM region_vertices
), p AS (
  SELECT v.region, v.k,
         (v.x * f.ex + v.y * f.ey + v.z * f.ez) / (v.x * f.cx + v.y * f.cy + v.z * f.cz) AS px,
         (v.x * f.nx + v.y * f.ny + v.z * f.nz) / (v.x * f.cx + v.y * f.cy + v.z * f.cz) AS py
  FROM v JOIN region_frames f ON f.region = v.region
)
SELECT a.region, a.px AS x1, a.py AS y1, b.px AS x2, b.py AS y2
FROM p a JOIN p b ON a.region = b.region AND b.k = a.k + 1
