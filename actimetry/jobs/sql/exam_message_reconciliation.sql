-- Messages against parsed and named attempts.
WITH m AS (
  SELECT CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS doc
  FROM (SELECT try(decode(value)) AS v FROM exam_messages)
)
SELECT count(*) AS message_count,
       count(doc) AS parsed_count,
       count(*) - count(doc) AS unparseable_count,
       count(*) FILTER (WHERE json_type(doc, '$.exam_name') = 'VARCHAR') AS named_attempt_count,
       count(DISTINCT doc->>'$.user_exam_id') AS distinct_user_exam_ids
FROM m
