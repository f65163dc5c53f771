-- needs: parse_size_scans, size_bins_from_centres
WITH kn AS (
  SELECT path, scan, j, (log10(diameters[j]) + log10(diameters[j + 1])) / 2 AS x, counts[j] AS y
  FROM parse_size_scans, range(1, len(diameters)) AS r(j)
), seg AS (
  SELECT a.path, a.scan, a.x AS xa, a.y AS ya, b.x AS xb, b.y AS yb
  FROM kn a JOIN kn b ON a.path = b.path AND a.scan = b.scan AND b.j = a.j + 1
), ends AS (
  SELECT path, scan, arg_min(x, j) AS x1, arg_min(y, j) AS y1, arg_max(x, j) AS xk, arg_max(y, j) AS yk
  FROM kn GROUP BY path, scan
), sb AS (
  SELECT s.path, s.scan, s.seconds_since_midnight, bn.diameter_start AS a, bn.diameter_end AS b
  FROM parse_size_scans s JOIN size_bins_from_centres bn ON bn.path = s.path
), mid AS (
  SELECT sb.path, sb.scan, sb.a,
    sum(CASE WHEN least(sb.b, seg.xb) > greatest(sb.a, seg.xa) AND seg.xb > seg.xa THEN
          (least(sb.b, seg.xb) - greatest(sb.a, seg.xa)) *
          ((seg.ya + (seg.yb - seg.ya) / (seg.xb - seg.xa) * (greatest(sb.a, seg.xa) - seg.xa)) +
           (seg.ya + (seg.yb - seg.ya) / (seg.xb - seg.xa) * (least(sb.b, seg.xb) - seg.xa))) / 2
        ELSE 0 END) AS m
  FROM sb LEFT JOIN seg ON seg.path = sb.path AND seg.scan = sb.scan
  GROUP BY sb.path, sb.scan, sb.a
)
SELECT sb.path, sb.scan, sb.seconds_since_midnight, sb.a AS diameter_start, sb.b AS diameter_end,
  sb.b - sb.a AS range,
  (coalesce(mid.m, 0) + CASE WHEN sb.a < e.x1 THEN e.y1 * (least(sb.b, e.x1) - sb.a) ELSE 0 END
                      + CASE WHEN sb.b > e.xk THEN e.yk * (sb.b - greatest(sb.a, e.xk)) ELSE 0 END) / (sb.b - sb.a) AS n_out
FROM sb JOIN ends e ON e.path = sb.path AND e.scan = sb.scan
LEFT JOIN mid ON mid.path = sb.path AND mid.scan = sb.scan AND mid.a = sb.a 
