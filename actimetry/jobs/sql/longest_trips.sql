-- Every trip of maximum duration, times as UTC timestamps.
SELECT trip_id, start_station_name, end_station_name,
       start_date AT TIME ZONE 'UTC' AS start_date, end_date AT TIME ZONE 'UTC' AS end_date,
       duration_sec / 3600.0 AS duration_hour
FROM bike_trips
WHERE duration_sec = (SELECT max(duration_sec) FROM bike_trips)
