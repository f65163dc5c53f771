-- needs: regional_nox
WITH v AS (
  SELECT spec, region, round_even(ALT_GIN, -3) AS alt1000, log10(mr) AS x FROM regional_nox WHERE mr > 0
), g AS (
  SELECT min(x) AS lo, max(x) AS hi FROM v
), s AS (
  SELECT spec, region, alt1000, count(*) AS n, stddev_samp(x) AS sd,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, min(x) AS xmin
  FROM v GROUP BY spec, region, alt1000 HAVING count(*) >= 2
), b AS (
  SELECT *, 0.9 * (CASE WHEN least(sd, iqr / 1.34) <> 0 THEN least(sd, iqr / 1.34) WHEN sd <> 0 THEN sd
                        WHEN abs(xmin) <> 0 THEN abs(xmin) ELSE 1 END) * pow(n, -0.2) AS bandwidth
  FROM s
), pts AS (
  SELECT k AS point, g.lo + (k - 1) * (g.hi - g.lo) / 511 AS gx FROM g, range(1, 513) AS r(k)
)
SELECT b.spec, b.region, b.alt1000, pts.point, pts.gx AS x,
       sum(exp(-0.5 * pow((pts.gx - v.x) / b.bandwidth, 2)) / sqrt(2 * pi())) / (b.n * b.bandwidth) AS density,
       b.n, b.bandwidth
FROM b JOIN v ON v.spec = b.spec AND v.region = b.region AND v.alt1000 = b.alt1000
CROSS JOIN pts
GROUP BY b.spec, b.region, b.alt1000, pts.point, pts.gx, b.n, b.bandwidth
