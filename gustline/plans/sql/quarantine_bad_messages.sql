-- Messages on the signals topic that are not envelopes, with the reason.
WITH t AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS v
  FROM topic_messages WHERE topic = 'turbine-signals'
)
SELECT * FROM (
  SELECT "partition", "offset", "timestamp", v AS value_text,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN v IS NULL OR NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(v, '$.signals'), '') <> 'OBJECT' THEN 'not_envelope' END AS reason
  FROM t
) WHERE reason IS NOT NULL
