-- needs: flight_windows_us
SELECT flightNumber,
       make_timestamp(start_us) AS startDate,
       make_timestamp(end_us) AS endDate,
       make_timestamp(day_us) AS dateOfFlight
FROM flight_windows_us
