-- needs: particle_dated
SELECT type, claimedFlight, flightNumber, count(*) AS n_rows
FROM particle_dated GROUP BY type, claimedFlight, flightNumber
