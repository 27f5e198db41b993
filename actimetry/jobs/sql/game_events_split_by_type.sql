-- Enriched events of the five stored types, with their dataset names.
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
SELECT CASE event_type WHEN 'purchase' THEN 'purchases' WHEN 'upgrade' THEN 'upgrades'
                       WHEN 'sell' THEN 'sales' WHEN 'ditch' THEN 'ditch' ELSE 'default_hits' END AS dataset,
       Accept, 'no-cache' AS Cache_Control, Host, User_Agent, event_type, item, item_type, "timestamp"
FROM e WHERE event_type IN ('purchase', 'upgrade', 'sell', 'ditch', 'default')
