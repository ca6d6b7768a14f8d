-- Rows, distinct reading times and their span per producer run stamp.
SELECT create_ts, count(*) AS rows, count(DISTINCT signal_ts) AS distinct_times,
       min(signal_ts) AS first_signal_ts, max(signal_ts) AS last_signal_ts
FROM signal_records GROUP BY create_ts
