-- needs: bottle_merge, region_frames, region_edges
-- private: containing regions of each point (great-circle edges, boundary inside), naive join over all edges
WITH pts AS (
  SELECT DISTINCT flightNumber, swas_case, swas_bottle, gc_date_time, LAT_GIN, LON_GIN,
         cos(radians(LAT_GIN)) * cos(radians(LON_GIN)) AS x, cos(radians(LAT_GIN)) * sin(radians(LON_GIN)) AS y,
         sin(radians(LAT_GIN)) AS z
  FROM bottle_merge WHERE LAT_GIN IS NOT NULL AND LON_GIN IS NOT NULL
), proj AS (
  SELECT p.flightNumber, p.swas_case, p.swas_bottle, p.gc_date_time, f.region,
         (p.x * f.ex + p.y * f.ey + p.z * f.ez) / (p.x * f.cx + p.y * f.cy + p.z * f.cz) AS qx,
         (p.x * f.nx + p.y * f.ny + p.z * f.nz) / (p.x * f.cx + p.y * f.cy + p.z * f.cz) AS qy
  FROM pts p, region_frames f
  WHERE p.x * f.cx + p.y * f.cy + p.z * f.cz > 0
), t AS (
  SELECT pr.flightNumber, pr.swas_case, pr.swas_bottle, pr.gc_date_time, pr.region,
    sum(CASE WHEN (e.y1 > pr.qy) <> (e.y2 > pr.qy)
              AND pr.qx < e.x1 + (pr.qy - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
    max(CASE WHEN abs((e.x2 - e.x1) * (pr.qy - e.y1) - (e.y2 - e.y1) * (pr.qx - e.x1))
                    <= 1e-11 * sqrt((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1))
              AND (e.x2 - e.x1) * (pr.qx - e.x1) + (e.y2 - e.y1) * (pr.qy - e.y1) >= -1e-11
              AND (e.x2 - e.x1) * (pr.qx - e.x1) + (e.y2 - e.y1) * (pr.qy - e.y1)
                  <= (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1) + 1e-11 THEN 1 ELSE 0 END) AS on_edge
  FROM proj pr JOIN region_edges e ON e.region = pr.region
  GROUP BY pr.flightNumber, pr.swas_case, pr.swas_bottle, pr.gc_date_time, pr.region
)
SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region FROM t WHERE crossings % 2 = 1 OR on_edge = 1
