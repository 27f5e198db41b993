-- Trips whose UTC start and end clock times both lie in 01:00:00 to 11:59:59.
SELECT count(*) AS morning_trips FROM bike_trips
WHERE (epoch_us(start_date) % 86400000000) / 1e6 BETWEEN 3600 AND 43199
  AND (epoch_us(end_date) % 86400000000) / 1e6 BETWEEN 3600 AND 43199
