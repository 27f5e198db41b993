-- Distinct non-NULL bike numbers.
SELECT count(DISTINCT bike_number) AS number_of_bikes FROM bike_trips
