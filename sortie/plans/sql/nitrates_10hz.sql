-- needs: nitrates_10hz_us
SELECT flightNumber, make_timestamp(b01) AS date, spec, mr, u, lod FROM nitrates_10hz_us
