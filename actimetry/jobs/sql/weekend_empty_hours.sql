-- Weekend empty snapshots per UTC hour.
SELECT CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS zero_bike_hour_freq
FROM station_status
WHERE bikes_available = 0 AND dayofweek(time AT TIME ZONE 'UTC') IN (0, 6)
GROUP BY 1 ORDER BY hour
