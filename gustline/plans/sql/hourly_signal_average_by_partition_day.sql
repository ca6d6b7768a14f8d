-- Mean number of each signal per stored date and UTC hour.
WITH entries AS (
  SELECT signal_date, CAST(hour(signal_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS v
  FROM signal_records
)
SELECT signal_date, hour, signal_name, avg(TRY_CAST(nullif(regexp_extract(trim(v), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT)) AS avg_signal_value
FROM entries GROUP BY ALL
