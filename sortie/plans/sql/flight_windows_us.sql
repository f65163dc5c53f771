-- needs: core_current
-- private: airborne window per flight in epoch microseconds
SELECT flightNumber,
       min(epoch_us(date)) AS start_us,
       max(epoch_us(date)) AS end_us,
       min(epoch_us(date)) - (min(epoch_us(date)) % 86400000000) AS day_us
FROM core_current
WHERE airborne
GROUP BY flightNumber
