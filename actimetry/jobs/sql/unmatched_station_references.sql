-- Station ids of trips and snapshots that have no station row.
SELECT 'trips.start' AS source, start_station_id AS station_id, count(*) AS row_count
FROM bike_trips WHERE start_station_id IS NOT NULL
  AND start_station_id NOT IN (SELECT station_id FROM bike_stations WHERE station_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'trips.end', end_station_id, count(*)
FROM bike_trips WHERE end_station_id IS NOT NULL
  AND end_station_id NOT IN (SELECT station_id FROM bike_stations WHERE station_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'status', station_id, count(*)
FROM station_status WHERE station_id IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM bike_stations WHERE station_id IS NOT NULL)
GROUP BY 2
