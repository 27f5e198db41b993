-- Latest counts of the three nearest stations at each weekday moment without bikes.
WITH p AS (SELECT DISTINCT station_id, lat, long FROM bike_stations WHERE lat IS NOT NULL AND long IS NOT NULL),
n AS (
  SELECT a.station_id, b.station_id AS neighbour_id,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2))) AS distance_km
  FROM p a JOIN p b ON a.station_id <> b.station_id
  QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY distance_km, b.station_id) <= 3
),
e AS (
  SELECT DISTINCT station_id, time FROM station_status
  WHERE bikes_available = 0 AND isodow(time AT TIME ZONE 'UTC') <= 5
),
c AS (
  SELECT station_id AS neighbour_id, time, max(bikes_available) AS bikes
  FROM station_status WHERE bikes_available IS NOT NULL GROUP BY ALL
),
m AS (SELECT n.*, e.time FROM e JOIN n USING (station_id))
SELECT m.station_id, m.neighbour_id, any_value(m.distance_km) AS distance_km, count(*) AS empty_moments,
       count(*) FILTER (WHERE c.bikes > 0) AS covered_moments
FROM m ASOF LEFT JOIN c ON m.neighbour_id = c.neighbour_id AND m.time >= c.time
GROUP BY 1, 2
