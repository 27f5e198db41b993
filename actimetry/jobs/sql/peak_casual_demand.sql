-- Top five peak-hour weekday departure groups of casual riders.
SELECT CAST(hour(start_date AT TIME ZONE 'UTC') AS INTEGER) AS start_hour, start_station_name,
       count(*) AS trip_freq, subscriber_type
FROM bike_trips
WHERE dayofweek(start_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
  AND hour(start_date AT TIME ZONE 'UTC') IN (8, 9, 10, 16, 17, 18)
  AND subscriber_type = 'Customer'
GROUP BY 1, start_station_name, subscriber_type
ORDER BY trip_freq DESC, start_hour ASC NULLS FIRST, start_station_name ASC NULLS FIRST
LIMIT 5
