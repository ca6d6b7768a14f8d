-- Distinct reading times per UTC day over every row that has landed (final result of the stream).
SELECT date_trunc('day', signal_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS signal_date,
       count(DISTINCT signal_ts) AS "Distinct"
FROM signal_records
GROUP BY 1
