-- Trips per rider type.
SELECT subscriber_type, count(trip_id) AS number_of_trips FROM bike_trips GROUP BY subscriber_type
