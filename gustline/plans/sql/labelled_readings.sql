-- Every map entry with its UTC hour, unchanged text and label.
WITH entries AS (
  SELECT CAST(hour(signal_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS signal_value
  FROM signal_records
)
SELECT e.hour, e.signal_name, e.signal_value, n.sig_mapping_name
FROM entries e LEFT JOIN signal_names n ON e.signal_name = n.sig_name
