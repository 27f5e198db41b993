-- Top ten (UTC hour, station name) pairs by weekday empty snapshots.
SELECT CAST(hour(st.time AT TIME ZONE 'UTC') AS INTEGER) AS hour, s.name, count(*) AS zero_bike_hour_freq
FROM station_status st JOIN bike_stations s ON st.station_id = s.station_id
WHERE st.bikes_available = 0 AND dayofweek(st.time AT TIME ZONE 'UTC') BETWEEN 1 AND 5
GROUP BY 1, s.name
ORDER BY zero_bike_hour_freq DESC, hour ASC, s.name ASC NULLS FIRST
LIMIT 10
