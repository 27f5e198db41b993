-- Five landmarks with the most stations; ties by landmark, NULL first.
SELECT landmark, count(*) AS number_of_stations
FROM bike_stations GROUP BY landmark
ORDER BY number_of_stations DESC, landmark ASC NULLS FIRST
LIMIT 5
