-- Weekday trips with fractional UTC start and end hours.
SELECT trip_id,
       CAST(hour(start_date AT TIME ZONE 'UTC') AS DOUBLE) + minute(start_date AT TIME ZONE 'UTC') / 60.0 AS start_hour,
       CAST(hour(end_date AT TIME ZONE 'UTC') AS DOUBLE) + minute(end_date AT TIME ZONE 'UTC') / 60.0 AS end_hour
FROM bike_trips
WHERE dayofweek(start_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
  AND dayofweek(end_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
ORDER BY start_hour, trip_id
