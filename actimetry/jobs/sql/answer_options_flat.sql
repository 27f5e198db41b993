-- One row per answer option with its question and option positions.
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
),
o AS (
  SELECT q.v, q.pos, q.q,
         CASE WHEN json_type(q.q, '$.options') = 'ARRAY' THEN json_extract(q.q, '$.options[*]') ELSE [] END AS os
  FROM q
)
SELECT o.v->>'$.user_exam_id' AS user_exam_id, o.v->>'$.exam_name' AS exam_name,
       o.pos AS question_position, o.q->>'$.id' AS question_id,
       CAST(r.i AS INTEGER) AS option_position,
       o.os[r.i + 1]->>'$.id' AS option_id,
       CAST(o.os[r.i + 1]->>'$.checked' AS BOOLEAN) AS checked,
       CAST(o.os[r.i + 1]->>'$.correct' AS BOOLEAN) AS correct,
       o.os[r.i + 1]->>'$.at' AS at,
       CAST(o.os[r.i + 1]->>'$.submitted' AS BIGINT) AS submitted
FROM o, range(0, len(o.os)) AS r(i)
WHERE json_type(o.os[r.i + 1]) <> 'NULL'
