-- needs: nitrate_current, first_science_flight
SELECT DISTINCT n.flightNumber, make_timestamp(epoch_us(n.date)) AS date, n.seconds_since_midnight, n.name,
       CASE WHEN isnan(n.value) THEN NULL ELSE n.value END AS value
FROM nitrate_current n JOIN first_science_flight f ON f.flightNumber = n.flightNumber
WHERE epoch_us(n.date) BETWEEN f.start_us AND f.start_us + 5500000000
