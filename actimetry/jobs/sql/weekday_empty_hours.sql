-- UTC hours ranked by weekday empty snapshots, top ten.
SELECT CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS zero_bike_hour_freq
FROM station_status
WHERE bikes_available = 0 AND dayofweek(time AT TIME ZONE 'UTC') BETWEEN 1 AND 5
GROUP BY 1 ORDER BY zero_bike_hour_freq DESC, hour ASC
LIMIT 10
