-- needs: particle_dated
SELECT flightNumber, make_timestamp(us - (us % 10000000)) AS date,
       avg(chl) AS chl, avg(nh4) AS nh4, avg(no3) AS no3, avg(org) AS org, avg(so4) AS so4
FROM particle_dated WHERE type = 'AMS' AND flightNumber IS NOT NULL
GROUP BY flightNumber, us - (us % 10000000)
