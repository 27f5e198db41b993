-- 24 equal-width bins of fractional UTC hours of end_date over the observed range.
WITH v AS (
  SELECT CAST(hour(end_date AT TIME ZONE 'UTC') AS DOUBLE) + minute(end_date AT TIME ZONE 'UTC') / 60.0 AS x
  FROM bike_trips
  WHERE dayofweek(start_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
    AND dayofweek(end_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v WHERE x IS NOT NULL
),
w AS (SELECT lo, (hi - lo) / 24.0 AS width FROM r WHERE lo IS NOT NULL),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(24)),
assigned AS (
  -- The bin whose edges lo + i*width hold x; the last bin also holds the maximum.
  SELECT (SELECT max(b.bin) FROM b WHERE b.bin = 0 OR v.x >= w.lo + b.bin * w.width) AS bin
  FROM v, w WHERE v.x IS NOT NULL
)
SELECT b.bin, w.lo + b.bin * w.width AS lo, w.lo + (b.bin + 1) * w.width AS hi,
       (SELECT count(*) FROM assigned a WHERE a.bin = b.bin) AS frequency
FROM b, w
ORDER BY b.bin
