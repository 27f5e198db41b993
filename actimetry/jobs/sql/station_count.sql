-- Rows of the station table.
SELECT count(*) AS number_of_stations FROM bike_stations
