-- Attempts per exam name; the NULL-name group counts 0.
WITH a AS (
  SELECT v FROM (SELECT try(decode(value)) AS v FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT v->>'$.exam_name' AS exam_name, count(v->>'$.exam_name') AS exam_count
FROM a GROUP BY 1 ORDER BY exam_count DESC
