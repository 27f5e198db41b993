-- Events per player and action, without events missing a field.
WITH m AS (
  SELECT "timestamp" AS ts,
         CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS doc
  FROM (SELECT try(decode(value)) AS v, "timestamp" FROM game_messages)
),
e AS (
  SELECT doc->>'$.Accept' AS Accept, doc->>'$.Host' AS Host, doc->>'$."User-Agent"' AS User_Agent,
         doc->>'$.event_type' AS event_type, doc->>'$.item' AS item, doc->>'$.item_type' AS item_type,
         strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
           || CASE WHEN epoch_us(ts) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS "timestamp"
  FROM m WHERE doc IS NOT NULL
)
SELECT Host, event_type, item, item_type, count(*) AS frequency FROM e
WHERE Host IS NOT NULL AND event_type IS NOT NULL AND item IS NOT NULL AND item_type IS NOT NULL
GROUP BY ALL ORDER BY Host, event_type, item, item_type
