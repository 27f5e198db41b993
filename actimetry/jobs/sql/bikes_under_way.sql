-- Trips under way at every start of a trip and every midnight; the peak is always at one of them.
WITH t AS (SELECT epoch_us(start_date) AS s, epoch_us(end_date) AS e FROM bike_trips WHERE end_date > start_date),
d AS (SELECT DISTINCT epoch_us(start_date) // 86400000000 AS day FROM bike_trips),
c AS (SELECT moment, sum(n) AS n FROM (SELECT s AS moment, 1 AS n FROM t UNION ALL SELECT e, -1 FROM t UNION ALL SELECT day * 86400000000, 0 FROM d) GROUP BY moment),
r AS (SELECT moment, sum(n) OVER (ORDER BY moment) AS trips FROM c),
p AS (SELECT moment // 86400000000 AS day, max(trips) AS peak, min_by(moment, -trips * 100000000000000000::HUGEINT + moment) AS peak_at FROM r GROUP BY ALL),
m AS (
  SELECT day, sum(greatest(least(e, (day + 1) * 86400000000) - greatest(s, day * 86400000000), 0)) / 86400000000 AS mean
  FROM d JOIN t ON s < (day + 1) * 86400000000 AND e > day * 86400000000 GROUP BY day
)
SELECT DATE '1970-01-01' + CAST(day AS INT) AS trip_date, CAST(peak AS BIGINT) AS peak_trips, make_timestamptz(peak_at) AS peak_at, coalesce(mean, 0) AS mean_trips
FROM d JOIN p USING (day) LEFT JOIN m USING (day)
