-- Percentage of weekday trips lasting at most thirty minutes.
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE duration_sec / 60.0 <= 30) / count(*) END AS percentage
FROM bike_trips
WHERE dayofweek(start_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
  AND dayofweek(end_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5
