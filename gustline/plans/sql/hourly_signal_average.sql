-- Mean number of each signal per UTC hour of day, over every map entry.
WITH entries AS (
  SELECT CAST(hour(signal_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS signal_value
  FROM signal_records
)
SELECT hour, signal_name, avg(CASE WHEN regexp_full_match(trim(signal_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(signal_value) AS FLOAT) END) AS avg_signal_value
FROM entries GROUP BY hour, signal_name
