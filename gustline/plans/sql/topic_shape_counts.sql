-- Messages per topic and shape: envelope, raw or other.
WITH t AS (SELECT topic, try(decode(value)) AS v FROM topic_messages)
SELECT topic,
  CASE WHEN v IS NULL OR NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'other'
       WHEN json_type(v, '$.signals') = 'OBJECT' THEN 'envelope'
       WHEN json_exists(v, '$."Date/Time"') THEN 'raw'
       ELSE 'other' END AS shape,
  count(*) AS messages
FROM t GROUP BY 1, 2
