-- Event log after deletes: per player and item, in message order, a delete cancels the
-- latest earlier action not yet cancelled. With running sums (+1 action, -1 delete), an
-- action is cancelled exactly when a later running sum drops below its own.
WITH r AS (
  SELECT topic, "partition", "offset" FROM (SELECT DISTINCT value, "timestamp", topic, "partition", "offset" FROM game_messages)
  WHERE value IS NOT NULL
  QUALIFY "timestamp" - lag("timestamp") OVER (PARTITION BY value ORDER BY "timestamp", topic, "partition", "offset") <= INTERVAL 2 SECOND
),
m AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts,
         CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS doc
  FROM (SELECT try(decode(value)) AS v, topic, "partition", "offset", "timestamp" FROM game_messages
        -- Without producer retries: the same text at most 2 seconds later.
        ANTI JOIN r USING (topic, "partition", "offset"))
),
e AS (
  SELECT topic, "partition", "offset", ts,
         doc->>'$.Accept' AS Accept, doc->>'$.Host' AS Host, doc->>'$."User-Agent"' AS User_Agent,
         doc->>'$.event_type' AS event_type, doc->>'$.item' AS item, doc->>'$.item_type' AS item_type,
         strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
           || CASE WHEN epoch_us(ts) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS "timestamp"
  FROM m WHERE doc IS NOT NULL
),
k AS (
  SELECT *, CASE WHEN event_type = 'delete' THEN -1 ELSE 1 END AS step
  FROM e
  WHERE Host IS NOT NULL AND item IS NOT NULL AND item_type IS NOT NULL
    AND event_type IN ('delete', 'purchase', 'upgrade', 'sell', 'ditch')
),
s AS (
  SELECT *, sum(step) OVER (PARTITION BY Host, item, item_type
                            ORDER BY ts, topic, "partition", "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM k
),
c AS (
  SELECT *, min(p) OVER (PARTITION BY Host, item, item_type
                         ORDER BY ts, topic, "partition", "offset"
                         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM s
)
SELECT "partition", "offset", Accept, Host, User_Agent, event_type, item, item_type, "timestamp"
FROM c WHERE step = 1 AND NOT coalesce(later < p, false)
UNION ALL
SELECT "partition", "offset", Accept, Host, User_Agent, event_type, item, item_type, "timestamp"
FROM e
WHERE event_type IS DISTINCT FROM 'delete'
  AND NOT coalesce(Host IS NOT NULL AND item IS NOT NULL AND item_type IS NOT NULL
                   AND event_type IN ('purchase', 'upgrade', 'sell', 'ditch'), false)
