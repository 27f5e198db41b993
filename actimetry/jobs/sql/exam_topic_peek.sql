-- First twenty messages by partition and offset.
SELECT "partition", "offset", try(decode(value)) AS value FROM exam_messages
ORDER BY "partition", "offset" LIMIT 20
