-- Trips that start and end at the same station name.
SELECT count(trip_id) AS total_roundtrips FROM bike_trips
WHERE start_station_name = end_station_name
