-- needs: merged_science, merged_hits
WITH r AS (
  SELECT m.*, h.region FROM merged_science m JOIN merged_hits h ON h.flightNumber = m.flightNumber AND h.date = m.date
), s AS (
  SELECT region, ALT_GIN, 'no' AS spec, (no_mr - no_u) < no_lod AS lod_flag FROM r
  UNION ALL
  SELECT region, ALT_GIN, 'no2' AS spec, (no2_mr - no2_u) < no2_lod AS lod_flag FROM r
)
SELECT region, spec, round_even(ALT_GIN, -3) AS alt1000, count(lod_flag) AS n_known,
       count(*) FILTER (WHERE lod_flag = false) AS n_detected,
       CASE WHEN count(lod_flag) > 0 THEN (count(*) FILTER (WHERE lod_flag = false))::DOUBLE / count(lod_flag) END AS fraction
FROM s GROUP BY region, spec, round_even(ALT_GIN, -3)
