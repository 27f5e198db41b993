-- Percentage of attempts whose counts say every question was correct.
WITH a AS (
  SELECT v FROM (SELECT try(decode(value)) AS v FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE
       100.0 * count(*) FILTER (WHERE CAST(v->>'$.sequences.counts.all_correct' AS BOOLEAN)) / count(*) END
       AS percentage
FROM a
