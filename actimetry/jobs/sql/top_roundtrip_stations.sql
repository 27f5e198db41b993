-- Five stations with the most round trips.
SELECT count(trip_id) AS trip_id_count, start_station_name, end_station_name
FROM bike_trips WHERE start_station_name = end_station_name
GROUP BY start_station_name, end_station_name
ORDER BY trip_id_count DESC, start_station_name ASC
LIMIT 5
