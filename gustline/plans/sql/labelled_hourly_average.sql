-- Hourly signal averages with the dimension's label in place of the signal name.
WITH entries AS (
  SELECT CAST(hour(signal_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS signal_value
  FROM signal_records
), averages AS (
  SELECT hour, signal_name, avg(CASE WHEN regexp_full_match(trim(signal_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(signal_value) AS FLOAT) END) AS avg_signal_value FROM entries GROUP BY hour, signal_name
)
SELECT a.hour, n.sig_mapping_name AS descriptive_signal_name, a.avg_signal_value
FROM averages a LEFT JOIN signal_names n ON a.signal_name = n.sig_name
