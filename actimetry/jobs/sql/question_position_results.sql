-- Questions per zero-based position and result.
WITH a AS (
  SELECT v,
         CASE WHEN json_type(v, '$.sequences.questions') = 'ARRAY'
              THEN json_extract(v, '$.sequences.questions[*]') ELSE [] END AS qs
  FROM (SELECT try(decode(value)) AS v FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
q AS (
  SELECT a.v, CAST(r.i AS INTEGER) AS pos, a.qs[r.i + 1] AS q
  FROM a, range(0, len(a.qs)) AS r(i)
  WHERE json_type(a.qs[r.i + 1]) <> 'NULL'
)
SELECT pos AS position, q->>'$.user_result' AS user_result, count(*) AS question_count
FROM q GROUP BY 1, 2
