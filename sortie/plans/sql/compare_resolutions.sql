-- needs: nitrates_10hz_us, merged_series, first_science_flight
WITH seg AS (
  SELECT 'A' AS label, (start_us - day_us) / 1e6 + 60 AS a, (start_us - day_us) / 1e6 + 360 AS b, flightNumber, day_us FROM first_science_flight
  UNION ALL
  SELECT 'B', (start_us - day_us) / 1e6 + 600, (start_us - day_us) / 1e6 + 900, flightNumber, day_us FROM first_science_flight
), rows AS (
  SELECT '10Hz' AS resolution, flightNumber, b01 AS us, spec, mr, u, lod FROM nitrates_10hz_us
  UNION ALL
  SELECT '10s', flightNumber, epoch_us(date), 'no', no_mr, no_u, no_lod FROM merged_series
  UNION ALL
  SELECT '10s', flightNumber, epoch_us(date), 'no2', no2_mr, no2_u, no2_lod FROM merged_series
)
SELECT r.resolution, s.label, r.spec, (r.us - s.day_us) / 1e6 - s.a AS offset, r.mr, r.u, r.lod, (r.mr - r.u) < r.lod AS lod_flag
FROM rows r JOIN seg s ON s.flightNumber = r.flightNumber
WHERE (r.us - s.day_us) / 1e6 > s.a AND (r.us - s.day_us) / 1e6 <= s.b AND ((r.mr - r.u) < r.lod) IS NOT NULL
