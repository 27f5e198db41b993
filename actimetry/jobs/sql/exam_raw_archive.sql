-- Every message value as text.
SELECT try(decode(value)) AS value FROM exam_messages
