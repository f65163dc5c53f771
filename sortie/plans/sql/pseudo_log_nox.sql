-- needs: merged_science
WITH s AS (
  SELECT flightNumber, date, 'no' AS spec, no_mr AS mr FROM merged_science
  UNION ALL
  SELECT flightNumber, date, 'no2' AS spec, no2_mr AS mr FROM merged_science
)
SELECT flightNumber, date, spec, mr, asinh(mr / 2) / ln(10) AS pseudo, CASE WHEN mr > 0 THEN log10(mr) END AS log10
FROM s WHERE mr IS NOT NULL
