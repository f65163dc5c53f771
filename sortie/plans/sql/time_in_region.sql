-- needs: merged_regions
SELECT flightNumber, region, count(*) AS n_buckets, 10 * count(*) AS seconds, min(date) AS first, max(date) AS last
FROM merged_regions WHERE region IS NOT NULL GROUP BY flightNumber, region
