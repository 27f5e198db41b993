-- Weekday trip durations in minutes, longest first.
SELECT trip_id, duration_sec / 60.0 AS trip_duration_min
FROM bike_trips
WHERE dayofweek(start_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
  AND dayofweek(end_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
ORDER BY trip_duration_min DESC NULLS LAST, trip_id
