-- needs: flight_windows_us
-- private: the science flight with the lowest code that has an airborne window
SELECT w.* FROM flight_windows_us w JOIN flight_list fl ON fl.flightNumber = w.flightNumber AND fl.kind = 'science'
ORDER BY w.flightNumber LIMIT 1
