-- Attempts of one exam.
WITH a AS (
  SELECT v FROM (SELECT try(decode(value)) AS v FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT v->>'$.exam_name' AS exam_name, count(*) AS exam_count
FROM a WHERE v->>'$.exam_name' = 'Hands-on Shell Scripting' GROUP BY 1
