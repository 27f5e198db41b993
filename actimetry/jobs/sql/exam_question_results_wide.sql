-- Results of the first six question positions per attempt.
WITH a AS (
  SELECT v,
         CASE WHEN json_type(v, '$.sequences.questions') = 'ARRAY'
              THEN json_extract(v, '$.sequences.questions[*]') ELSE [] END AS qs
  FROM (SELECT try(decode(value)) AS v FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT v->>'$.user_exam_id' AS user_exam_id, v->>'$.exam_name' AS exam_name,
       qs[1]->>'$.user_result' AS question_0, qs[2]->>'$.user_result' AS question_1,
       qs[3]->>'$.user_result' AS question_2, qs[4]->>'$.user_result' AS question_3,
       qs[5]->>'$.user_result' AS question_4, qs[6]->>'$.user_result' AS question_5
FROM a
