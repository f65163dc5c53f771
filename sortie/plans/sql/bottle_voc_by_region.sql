-- needs: bottle_composition
SELECT region, species, count(value) AS n_bottles, count(DISTINCT CASE WHEN value IS NOT NULL THEN flightNumber END) AS n_flights,
       avg(value) AS mean_value
FROM bottle_composition GROUP BY region, species
