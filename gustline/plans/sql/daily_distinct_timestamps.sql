-- Distinct reading times per UTC day; null times form one row counting 0.
SELECT date_trunc('day', signal_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS signal_date,
       count(DISTINCT signal_ts) AS "Distinct"
FROM signal_records
GROUP BY 1
