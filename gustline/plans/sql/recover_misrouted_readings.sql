-- Raw readings on the signals topic as table rows, stamped with the message's own time.
WITH t AS (SELECT "timestamp" AS create_ts, try(decode(value)) AS v FROM topic_messages WHERE topic = 'turbine-signals'),
j AS (SELECT create_ts, CASE WHEN json_valid(v) THEN v END AS v FROM t),
raw AS (
  SELECT *, CASE WHEN regexp_full_match(v ->> '$."Date/Time"', '[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}')
                 THEN try_strptime(v ->> '$."Date/Time"', '%d %m %Y %H:%M') END AS reading_time
  FROM j WHERE json_type(v) = 'OBJECT' AND json_exists(v, '$."Date/Time"') AND coalesce(json_type(v, '$.signals'), '') <> 'OBJECT'
)
SELECT CAST(reading_time AS DATE) AS signal_date, reading_time AT TIME ZONE 'UTC' AS signal_ts,
       CAST(create_ts AT TIME ZONE 'UTC' AS DATE) AS create_date, create_ts,
       MAP {'LV_ActivePower': v ->> '$."LV ActivePower (kW)"', 'Wind_Speed': v ->> '$."Wind Speed (m/s)"',
            'Theoretical_Power_Curve': v ->> '$."Theoretical_Power_Curve (KWh)"', 'Wind_Direction': v ->> '$."Wind Direction (°)"'} AS signals
FROM raw
