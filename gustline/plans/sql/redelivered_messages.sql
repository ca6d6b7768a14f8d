-- Payloads held by two or more messages of one topic.
SELECT topic, decode(value) AS value_text, count(*) AS copies, min("timestamp") AS first_timestamp
FROM topic_messages WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
