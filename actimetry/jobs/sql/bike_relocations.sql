-- Moves of bikes between the end of one trip and the start of the next.
WITH t AS (
  SELECT *, lag(end_station_id) OVER w AS from_station_id, lag(end_date) OVER w AS left_at
  FROM bike_trips WHERE bike_number IS NOT NULL WINDOW w AS (PARTITION BY bike_number ORDER BY start_date, trip_id)
)
SELECT from_station_id, start_station_id AS to_station_id, count(*) AS move_count, count(DISTINCT bike_number) AS bike_count,
       avg(epoch_us(start_date) - epoch_us(left_at)) / 3600000000 AS mean_idle_hours
FROM t WHERE from_station_id <> start_station_id AND start_date >= left_at GROUP BY ALL
