-- Distinct non-NULL trip ids.
SELECT count(DISTINCT trip_id) AS number_of_trips FROM bike_trips
