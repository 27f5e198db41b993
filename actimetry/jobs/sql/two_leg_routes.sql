-- Journeys A to B to C ranked by the mean trip count of both routes (all pairs).
WITH r AS (
  SELECT start_station_name AS a, end_station_name AS b, count(*) AS n
  FROM bike_trips GROUP BY 1, 2
)
SELECT r1.a AS start_station_name, r1.b AS via_station_name, r2.b AS end_station_name,
       (r1.n + r2.n) / 2.0 AS commuter_trips_count
FROM r r1 JOIN r r2 ON r1.b = r2.a
ORDER BY commuter_trips_count DESC, start_station_name ASC NULLS FIRST,
         via_station_name ASC NULLS FIRST, end_station_name ASC NULLS FIRST
LIMIT 5
