-- The earliest copy of every attempt with a text as user_exam_id, typed.
WITH a AS (
  SELECT v, "timestamp" AS ts, "partition" AS p, "offset" AS o, v->>'$.user_exam_id' AS user_exam_id
  FROM (SELECT try(decode(value)) AS v, * FROM exam_messages)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.user_exam_id') = 'VARCHAR' AND v->>'$.user_exam_id' <> ''
),
f AS (
  SELECT *, count(*) OVER (PARTITION BY user_exam_id) AS delivery_count
  FROM a QUALIFY row_number() OVER (PARTITION BY user_exam_id ORDER BY ts, p, o) = 1
)
SELECT user_exam_id, v->>'$.base_exam_id' AS base_exam_id, v->>'$.exam_name' AS exam_name,
       TRY_CAST(v->>'$.started_at' AS TIMESTAMPTZ) AS started_at,
       make_timestamptz(CAST(trunc(TRY_CAST(v->>'$.keen_created_at' AS DECIMAL(38, 12)) * 1000000) AS BIGINT)) AS created_at,
       ts AS arrived_at, CAST(TRY_CAST(v->>'$.max_attempts' AS DECIMAL(18, 3)) AS INT) AS max_attempts,
       CASE v->>'$.certification' WHEN 'true' THEN true WHEN 'false' THEN false END AS certification, delivery_count
FROM f
