-- Distinct reading times per UTC day straight from the raw lines.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(date_time, '[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(date_time, '%d %m %Y %H:%M') END AS ts
  FROM raw_readings
)
SELECT date_trunc('day', ts) AT TIME ZONE 'UTC' AS signal_date, count(DISTINCT ts) AS "Distinct"
FROM t GROUP BY 1
