-- Every message of the signals topic decoded into a table row; non-envelopes give null rows.
WITH t AS (SELECT try(decode(value)) AS v FROM topic_messages WHERE topic = 'turbine-signals'),
j AS (SELECT CASE WHEN json_valid(v) THEN v END AS v FROM t),
o AS (SELECT v, coalesce(json_type(v) = 'OBJECT', false) AS is_obj FROM j),
decoded AS (
  SELECT
    CASE WHEN is_obj AND json_type(v, '$.signal_date') = 'VARCHAR' THEN TRY_CAST(v ->> '$.signal_date' AS DATE) END AS signal_date,
    CASE WHEN is_obj AND json_type(v, '$.signal_ts') = 'VARCHAR' THEN TRY_CAST(v ->> '$.signal_ts' AS TIMESTAMPTZ) END AS signal_ts,
    CASE WHEN is_obj AND json_type(v, '$.create_date') = 'VARCHAR' THEN TRY_CAST(v ->> '$.create_date' AS DATE) END AS create_date,
    CASE WHEN is_obj AND json_type(v, '$.create_ts') = 'VARCHAR' THEN TRY_CAST(v ->> '$.create_ts' AS TIMESTAMPTZ) END AS create_ts,
    CASE WHEN is_obj AND json_type(v, '$.signals') = 'OBJECT'
         THEN CAST(json_transform(v -> '$.signals', '"MAP(VARCHAR, VARCHAR)"') AS MAP(VARCHAR, VARCHAR)) END AS signals
  FROM o
)
SELECT * FROM decoded
