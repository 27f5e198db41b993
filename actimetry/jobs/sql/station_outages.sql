-- Longest runs of successive observations without bikes or docks, per station.
WITH k AS (
  SELECT station_id, 'empty' AS kind, time, max(CAST(bikes_available = 0 AS INT)) AS out
  FROM station_status WHERE bikes_available IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT station_id, 'full', time, max(CAST(docks_available = 0 AS INT))
  FROM station_status WHERE docks_available IS NOT NULL GROUP BY ALL
),
n AS (
  SELECT *, lead(time) OVER w AS next_time,
         row_number() OVER w - row_number() OVER (PARTITION BY station_id, kind, out ORDER BY time) AS run
  FROM k WINDOW w AS (PARTITION BY station_id, kind ORDER BY time)
)
SELECT station_id, kind, min(time) AS outage_start, arg_max(struct_pack(t := next_time), time).t AS outage_end,
       count(*) AS observation_count
FROM n WHERE out = 1 GROUP BY station_id, kind, run
