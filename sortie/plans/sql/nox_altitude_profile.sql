-- needs: regional_nox
SELECT flightNumber, date, spec, region, ALT_GIN,
       (epoch_us(date) - min(epoch_us(date)) OVER (PARTITION BY flightNumber)) / 1e6 AS duration
FROM regional_nox
