-- Five known stations with the most empty snapshots.
SELECT s.station_id, s.name, count(*) AS zero_bike_event_number
FROM station_status st JOIN bike_stations s ON st.station_id = s.station_id
WHERE st.bikes_available = 0
GROUP BY s.station_id, s.name
ORDER BY zero_bike_event_number DESC, s.station_id ASC
LIMIT 5
