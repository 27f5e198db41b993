-- Weekday trips by route and UTC start hour.
SELECT start_station_name, end_station_name, hour(start_date)::INTEGER AS start_hour, count(*) AS trip_count
FROM bike_trips WHERE isodow(start_date) <= 5
GROUP BY ALL
