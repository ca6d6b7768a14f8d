-- Every ten-minute slot of each signal from its first to its last number; empty slots carry the value on.
WITH entries AS (
  SELECT signal_ts, unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS v
  FROM signal_records WHERE signal_ts IS NOT NULL
), numbers AS (
  SELECT signal_name, time_bucket(INTERVAL 10 MINUTES, signal_ts) AS slot_start, TRY_CAST(nullif(regexp_extract(trim(v), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS number FROM entries
), slots AS (
  SELECT signal_name, slot_start, count(*) AS readings, avg(number) AS signal_value
  FROM numbers WHERE number IS NOT NULL GROUP BY ALL
), spine AS (
  SELECT signal_name, unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 10 MINUTES)) AS slot_start
  FROM slots GROUP BY signal_name
)
SELECT signal_name, slot_start, coalesce(readings, 0) AS readings,
       last_value(signal_value IGNORE NULLS) OVER (PARTITION BY signal_name ORDER BY slot_start) AS signal_value
FROM spine LEFT JOIN slots USING (signal_name, slot_start)
