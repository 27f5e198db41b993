-- Trips whose UTC start and end clock times both lie in 12:00:00 to 23:59:59.
SELECT count(*) AS afternoon_trips FROM bike_trips
WHERE (epoch_us(start_date) % 86400000000) / 1e6 BETWEEN 43200 AND 86399
  AND (epoch_us(end_date) % 86400000000) / 1e6 BETWEEN 43200 AND 86399
