-- Exam groups tied at the lowest attempt count.
WITH a AS (
  SELECT v FROM (SELECT try(decode(value)) AS v FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
c AS (SELECT v->>'$.exam_name' AS exam_name, count(v->>'$.exam_name') AS exam_count FROM a GROUP BY 1)
SELECT * FROM c WHERE exam_count = (SELECT min(exam_count) FROM c)
