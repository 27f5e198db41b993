-- Rows, distinct ids and NULL ids of the trip key.
SELECT row_count, distinct_trip_ids, null_trip_ids,
       row_count = distinct_trip_ids AND null_trip_ids = 0 AS is_unique
FROM (SELECT count(*) AS row_count,
             count(DISTINCT trip_id) AS distinct_trip_ids,
             count(*) FILTER (WHERE trip_id IS NULL) AS null_trip_ids
      FROM bike_trips)
