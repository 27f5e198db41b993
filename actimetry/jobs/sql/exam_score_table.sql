-- Flat per-attempt score table from the counts of each attempt.
WITH a AS (
  SELECT v FROM (SELECT try(decode(value)) AS v FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT v->>'$.user_exam_id' AS user_exam_id, v->>'$.exam_name' AS exam_name,
       CAST(v->>'$.sequences.counts.all_correct' AS BOOLEAN) AS all_correct,
       CAST(v->>'$.sequences.counts.correct' AS BIGINT) AS correct,
       CAST(v->>'$.sequences.counts.incomplete' AS BIGINT) AS incomplete,
       CAST(v->>'$.sequences.counts.incorrect' AS BIGINT) AS incorrect,
       CAST(v->>'$.sequences.counts.submitted' AS BIGINT) AS submitted,
       CAST(v->>'$.sequences.counts.total' AS BIGINT) AS total,
       CAST(v->>'$.sequences.counts.unanswered' AS BIGINT) AS unanswered
FROM a
