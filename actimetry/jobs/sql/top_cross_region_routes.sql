-- Five busiest routes between two regions.
SELECT count(*) AS number_of_commuter_trips, t.start_station_name, t.end_station_name,
       s.landmark AS start_landmark, e.landmark AS end_landmark
FROM bike_trips t
JOIN bike_stations s ON t.start_station_id = s.station_id
JOIN bike_stations e ON t.end_station_id = e.station_id
WHERE s.landmark IS NOT NULL AND e.landmark IS NOT NULL AND s.landmark <> e.landmark
GROUP BY t.start_station_name, t.end_station_name, s.landmark, e.landmark
ORDER BY number_of_commuter_trips DESC, start_station_name ASC NULLS FIRST, end_station_name ASC NULLS FIRST,
         start_landmark ASC NULLS FIRST, end_landmark ASC NULLS FIRST
LIMIT 5
