-- Rows reports cannot use cleanly, with their first problem.
SELECT * FROM (
  SELECT signal_date, signal_ts, create_date, create_ts, signals,
    CASE WHEN signal_ts IS NULL THEN 'no_time'
         WHEN signals IS NULL OR cardinality(signals) = 0 THEN 'no_signals'
         WHEN signal_date IS NULL OR signal_date <> CAST(signal_ts AT TIME ZONE 'UTC' AS DATE) THEN 'date_mismatch'
         WHEN len(list_filter(map_values(signals), lambda x: x IS NOT NULL AND NOT regexp_full_match(trim(x), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) > 0
           THEN 'bad_value' END AS reason
  FROM signal_records
) WHERE reason IS NOT NULL
