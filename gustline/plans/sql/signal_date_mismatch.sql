-- Producer runs with rows whose signal_date is not the UTC date of signal_ts.
SELECT create_ts,
       count(*) FILTER (WHERE signal_date IS NOT NULL AND signal_ts IS NOT NULL
                        AND signal_date <> CAST(signal_ts AT TIME ZONE 'UTC' AS DATE)) AS mismatched,
       count(*) AS rows
FROM signal_records GROUP BY create_ts HAVING mismatched > 0
