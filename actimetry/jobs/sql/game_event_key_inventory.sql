-- Messages holding each top-level key.
WITH m AS (
  SELECT row_number() OVER () AS id,
         CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS doc
  FROM (SELECT try(decode(value)) AS v FROM game_messages)
),
k AS (SELECT DISTINCT id, unnest(json_keys(doc)) AS key_name FROM m WHERE doc IS NOT NULL)
SELECT key_name, count(*) AS message_count FROM k GROUP BY key_name
