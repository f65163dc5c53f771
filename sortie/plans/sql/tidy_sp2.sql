-- needs: particle_dated
SELECT flightNumber, make_timestamp(us - (us % 10000000)) AS date,
       avg(mass_bc_ugm3) AS mass_bc_ugm3, avg(n_bc) AS n_bc
FROM particle_dated WHERE type = 'SP2' AND flightNumber IS NOT NULL
GROUP BY flightNumber, us - (us % 10000000)
