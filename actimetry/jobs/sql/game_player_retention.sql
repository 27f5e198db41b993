-- Active days of every player, counted from their first.
WITH m AS (
  SELECT "timestamp" AS ts, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS doc
  FROM (SELECT try(decode(value)) AS v, "timestamp" FROM game_messages)
),
d AS (SELECT DISTINCT doc->>'$.Host' AS host, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM m WHERE doc->>'$.Host' IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY host) AS first_date FROM d),
n AS (SELECT first_date, count(DISTINCT host) AS new_players FROM f GROUP BY ALL)
SELECT first_date, CAST(day - first_date AS INT) AS days_since, new_players, count(*) AS active_players, count(*) / new_players AS retained_share
FROM f JOIN n USING (first_date) GROUP BY first_date, day, new_players
