-- Distinct exam names of attempts.
WITH a AS (
  SELECT v FROM (SELECT try(decode(value)) AS v FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT count(DISTINCT v->>'$.exam_name') AS distinct_exam_count FROM a
