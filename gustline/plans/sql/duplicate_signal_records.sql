-- Rows stored two or more times, compared with map entries in key order.
WITH k AS (
  SELECT signal_date, signal_ts, create_date, create_ts, signals,
         list_sort(map_entries(signals)) AS entries
  FROM signal_records
)
SELECT signal_date, signal_ts, create_date, create_ts, any_value(signals) AS signals, count(*) AS copies
FROM k GROUP BY signal_date, signal_ts, create_date, create_ts, entries HAVING count(*) >= 2
