-- Attempts with several messages, and the longest pause between two in a row.
WITH a AS (
  SELECT "timestamp" AS ts, v->>'$.user_exam_id' AS user_exam_id
  FROM (SELECT try(decode(value)) AS v, * FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.user_exam_id') = 'VARCHAR' AND v->>'$.user_exam_id' <> ''
),
g AS (SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_exam_id ORDER BY ts), 0) / 1000000.0 AS gap FROM a)
SELECT user_exam_id, count(*) AS delivery_count, min(ts) AS first_arrived_at, max(ts) AS last_arrived_at, max(gap) AS longest_gap_seconds
FROM g GROUP BY user_exam_id HAVING count(*) > 1
