-- Non-NULL count, distinct values, most frequent value and its frequency per column.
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
),
cells AS (
  UNPIVOT (SELECT Accept, Host, User_Agent AS "User-Agent", event_type, item, item_type, "timestamp" FROM e)
  ON COLUMNS(*) INTO NAME column_name VALUE value
),
names(column_name) AS (VALUES ('Accept'), ('Host'), ('User-Agent'), ('event_type'), ('item'), ('item_type'), ('timestamp')),
per_value AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary" ASC) AS rn
  FROM per_value
)
SELECT names.column_name,
       coalesce((SELECT sum(n) FROM per_value p WHERE p.column_name = names.column_name), 0)::BIGINT AS count,
       (SELECT count(*) FROM per_value p WHERE p.column_name = names.column_name) AS "unique",
       (SELECT value FROM ranked r WHERE r.column_name = names.column_name AND rn = 1) AS top,
       (SELECT n FROM ranked r WHERE r.column_name = names.column_name AND rn = 1) AS freq
FROM names
