-- Each distinct row once, maps compared with entries in key order.
WITH k AS (
  SELECT signal_date, signal_ts, create_date, create_ts, signals,
         list_sort(map_entries(signals)) AS entries
  FROM signal_records
)
SELECT signal_date, signal_ts, create_date, create_ts, any_value(signals) AS signals
FROM k GROUP BY signal_date, signal_ts, create_date, create_ts, entries
