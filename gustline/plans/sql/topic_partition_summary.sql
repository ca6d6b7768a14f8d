-- Messages, offset range, timestamp range and null payloads per topic partition.
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_messages GROUP BY topic, "partition"
