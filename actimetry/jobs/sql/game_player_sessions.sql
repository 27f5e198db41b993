-- Each player's events, split where more than 30 minutes pass between two.
WITH m AS (
  SELECT "timestamp" AS ts, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS doc
  FROM (SELECT try(decode(value)) AS v, "timestamp" FROM game_messages)
),
e AS (SELECT doc->>'$.Host' AS Host, doc->>'$.event_type' AS event_type, ts FROM m WHERE doc->>'$.Host' IS NOT NULL),
b AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY Host ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM e
),
s AS (SELECT *, sum(begins) OVER (PARTITION BY Host ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT Host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (WHERE event_type <> 'default') AS action_count
FROM s GROUP BY Host, session
