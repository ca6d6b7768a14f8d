-- Rows per whole number of UTC days between reading and producer run.
SELECT CAST(CAST(create_ts AT TIME ZONE 'UTC' AS DATE) - CAST(signal_ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM signal_records GROUP BY 1
