-- needs: bottle_merge, bottle_hits
-- private: bottles with their region ('other' when none) and index within flight and region
WITH r AS (
  SELECT b.*, coalesce(h.region, 'other') AS region
  FROM bottle_merge b LEFT JOIN bottle_hits h
    ON h.flightNumber = b.flightNumber AND h.swas_case = b.swas_case AND h.swas_bottle = b.swas_bottle
   AND h.gc_date_time = b.gc_date_time
)
SELECT *, row_number() OVER (PARTITION BY flightNumber, region
                             ORDER BY start_sample_date_time, swas_case, swas_bottle, gc_date_time) AS bottle_index
FROM r
