-- Key paths and JSON types of messages that are one JSON object.
WITH m AS (
  SELECT "partition" AS p, "offset" AS o, try(decode(value)) AS v FROM exam_messages
),
nodes AS (
  SELECT m.p, m.o,
         regexp_replace(regexp_replace(t.fullkey, '\[[0-9]+\]', '[]', 'g'), '^\$\.?', '') AS path,
         CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM m, json_tree(m.v) AS t
  WHERE json_valid(m.v) AND json_type(m.v) = 'OBJECT' AND t.fullkey <> '$'
)
SELECT path, json_type, count(DISTINCT (p, o)) AS message_count FROM nodes GROUP BY 1, 2
