-- Five busiest UTC start hours of trips with both ends on Monday to Friday.
SELECT CAST(hour(start_date AT TIME ZONE 'UTC') AS INTEGER) AS start_hour, count(*) AS start_hour_freq
FROM bike_trips
WHERE dayofweek(start_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
  AND dayofweek(end_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
GROUP BY 1 ORDER BY start_hour_freq DESC, start_hour ASC
LIMIT 5
