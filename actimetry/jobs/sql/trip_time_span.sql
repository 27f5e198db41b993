-- First start and last end over all trips, as UTC timestamps.
SELECT min(start_date) AT TIME ZONE 'UTC' AS earliest_start_date,
       max(end_date) AT TIME ZONE 'UTC' AS latest_end_date
FROM bike_trips
