-- Mean, lowest and highest number per UTC calendar month and signal.
WITH entries AS (
  SELECT CAST(date_trunc('month', signal_ts AT TIME ZONE 'UTC') AS DATE) AS month,
         unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS signal_value
  FROM signal_records
), n AS (SELECT month, signal_name, CASE WHEN regexp_full_match(trim(signal_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(signal_value) AS FLOAT) END AS v FROM entries)
SELECT month, signal_name, avg(v) AS avg_signal_value, min(v) AS min_signal_value, max(v) AS max_signal_value
FROM n GROUP BY month, signal_name
