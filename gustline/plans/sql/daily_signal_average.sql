-- Mean and count of usable numbers per UTC day and signal.
WITH entries AS (
  SELECT CAST(signal_ts AT TIME ZONE 'UTC' AS DATE) AS day,
         unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS signal_value
  FROM signal_records
), n AS (SELECT day, signal_name, CASE WHEN regexp_full_match(trim(signal_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(signal_value) AS FLOAT) END AS v FROM entries)
SELECT day, signal_name, avg(v) AS avg_signal_value, count(v) AS readings
FROM n GROUP BY day, signal_name
