-- The signals topic as text payloads with their positions.
SELECT topic, "partition", "offset", decode(value) AS value_text
FROM topic_messages WHERE topic = 'turbine-signals'
