-- Trips per route, busiest first.
SELECT count(trip_id) AS count_id, start_station_name, end_station_name
FROM bike_trips GROUP BY start_station_name, end_station_name
ORDER BY count_id DESC, start_station_name ASC NULLS FIRST, end_station_name ASC NULLS FIRST
