-- needs: merged_series
-- private: merged rows of flights that are not ground tests
SELECT * FROM merged_series
WHERE flightNumber NOT IN (SELECT flightNumber FROM flight_list WHERE kind = 'test')
