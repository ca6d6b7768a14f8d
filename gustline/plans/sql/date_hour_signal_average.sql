-- Mean number per UTC clock hour of each date and signal.
WITH entries AS (
  SELECT date_trunc('hour', signal_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
         unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS signal_value
  FROM signal_records
)
SELECT hour_start, signal_name, avg(CASE WHEN regexp_full_match(trim(signal_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(signal_value) AS FLOAT) END) AS avg_signal_value
FROM entries GROUP BY hour_start, signal_name
