-- For UTC hours 9 and 18, the ten station names with the most weekday snapshots.
WITH c AS (
  SELECT CAST(hour(st.time AT TIME ZONE 'UTC') AS INTEGER) AS hour, s.name, count(*) AS snapshot_count
  FROM station_status st JOIN bike_stations s ON st.station_id = s.station_id
  WHERE dayofweek(st.time AT TIME ZONE 'UTC') BETWEEN 1 AND 5
    AND hour(st.time AT TIME ZONE 'UTC') IN (9, 18)
  GROUP BY 1, s.name
)
SELECT hour, name, snapshot_count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY snapshot_count DESC, name ASC NULLS FIRST) AS rn
  FROM c
) WHERE rn <= 10
