-- Bikes available per station and UTC hour on weekdays.
SELECT station_id, CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS snapshot_count,
       CAST(sum(bikes_available) AS BIGINT) AS bikes_available_sum,
       avg(bikes_available) AS bikes_available_avg,
       count(*) FILTER (WHERE bikes_available = 0) / count(*) AS empty_share
FROM station_status
WHERE dayofweek(time AT TIME ZONE 'UTC') BETWEEN 1 AND 5
GROUP BY station_id, 2
