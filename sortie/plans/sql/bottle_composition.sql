-- needs: bottle_regions
WITH l AS (
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'benzene' AS species, benzene AS value FROM bottle_regions
  UNION ALL
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'ethane' AS species, ethane AS value FROM bottle_regions
  UNION ALL
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'ethene' AS species, ethene AS value FROM bottle_regions
  UNION ALL
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'ethyne' AS species, ethyne AS value FROM bottle_regions
  UNION ALL
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'iso_butane' AS species, iso_butane AS value FROM bottle_regions
  UNION ALL
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'isoprene' AS species, isoprene AS value FROM bottle_regions
  UNION ALL
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'n_butane' AS species, n_butane AS value FROM bottle_regions
  UNION ALL
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'propane' AS species, propane AS value FROM bottle_regions
  UNION ALL
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'propene' AS species, propene AS value FROM bottle_regions
  UNION ALL
  SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, 'toluene' AS species, toluene AS value FROM bottle_regions
), w AS (
  SELECT *,
    coalesce(sum(CASE WHEN value > 0 THEN value END) OVER (PARTITION BY flightNumber, swas_case, swas_bottle, gc_date_time
             ORDER BY species ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_before,
    coalesce(sum(CASE WHEN value < 0 THEN value END) OVER (PARTITION BY flightNumber, swas_case, swas_bottle, gc_date_time
             ORDER BY species ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before,
    sum(value) OVER (PARTITION BY flightNumber, swas_case, swas_bottle, gc_date_time) AS total
  FROM l
)
SELECT flightNumber, swas_case, swas_bottle, gc_date_time, region, bottle_index, species, value,
  CASE WHEN value >= 0 THEN pos_before WHEN value < 0 THEN neg_before + value END AS ymin,
  CASE WHEN value >= 0 THEN pos_before + value WHEN value < 0 THEN neg_before END AS ymax,
  total
FROM w
