-- Share of right answers per question, and the mean share of right ones among the other answers of the attempt.
WITH a AS (
  SELECT row_number() OVER () AS attempt, v,
         CASE WHEN json_type(v, '$.sequences.questions') = 'ARRAY'
              THEN json_extract(v, '$.sequences.questions[*]') ELSE [] END AS qs
  FROM (SELECT try(decode(value)) AS v FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
q AS (
  SELECT attempt, v->>'$.exam_name' AS exam_name, q->>'$.id' AS question_id,
         CAST(coalesce(q->>'$.user_result' = 'correct', false) AS INT) AS ok
  FROM (SELECT attempt, v, unnest(qs) AS q FROM a) WHERE json_type(q) = 'OBJECT'
),
r AS (
  SELECT *, (sum(ok) OVER w - ok) / nullif(count(*) OVER w - 1, 0) AS rest FROM q WINDOW w AS (PARTITION BY attempt)
)
SELECT exam_name, question_id, count(*) AS answer_count, avg(ok) AS correct_share,
       avg(rest) FILTER (WHERE ok = 1) AS rest_score_if_right, avg(rest) FILTER (WHERE ok = 0) AS rest_score_if_wrong
FROM r WHERE question_id IS NOT NULL GROUP BY 1, 2
