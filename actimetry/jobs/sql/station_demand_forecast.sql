-- Mean departures by station, hour and kind of day before the last 28 days, laid out over those days.
WITH t AS (
  SELECT start_station_id AS station_id, start_date AT TIME ZONE 'UTC' AS started FROM bike_trips
),
span AS (SELECT min(started)::DATE AS first_day, max(started)::DATE - 27 AS begin_day FROM t),
learned AS (
  SELECT isodow(d.day) > 5 AS weekend, count(*) AS days
  FROM span, LATERAL (SELECT unnest(generate_series(first_day, begin_day - 1, INTERVAL 1 DAY)) AS day) d GROUP BY 1
),
counted AS (
  SELECT station_id, isodow(started) > 5 AS weekend, hour(started) AS hour, count(*) AS departures
  FROM t, span WHERE started < begin_day AND station_id IS NOT NULL GROUP BY ALL
),
hours AS (
  SELECT s.station_id, h.hour_start
  FROM (SELECT DISTINCT station_id FROM counted) s, span,
       LATERAL (SELECT unnest(generate_series(begin_day, begin_day + INTERVAL 671 HOUR, INTERVAL 1 HOUR)) AS hour_start) h
)
SELECT h.station_id, h.hour_start AT TIME ZONE 'UTC' AS hour_start,
       coalesce(c.departures / l.days, 0.0)::DOUBLE AS expected_departures
FROM hours h
LEFT JOIN counted c ON c.station_id = h.station_id AND c.hour = hour(h.hour_start) AND c.weekend = (isodow(h.hour_start) > 5)
LEFT JOIN learned l ON l.weekend = (isodow(h.hour_start) > 5)
