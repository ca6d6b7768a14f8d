-- Distinct reading times per UTC day in the raw lines against the table.
WITH c AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(date_time, '[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}')
                       THEN try_strptime(date_time, '%d %m %Y %H:%M') END AS t
  FROM raw_readings
), s AS (
  SELECT DISTINCT signal_ts AT TIME ZONE 'UTC' AS t FROM signal_records
), u AS (
  SELECT coalesce(c.t, s.t) AS t, c.t IS NOT NULL AS in_csv, s.t IS NOT NULL AS in_table
  FROM (SELECT * FROM c WHERE t IS NOT NULL) c FULL OUTER JOIN (SELECT * FROM s WHERE t IS NOT NULL) s ON c.t = s.t
)
SELECT CAST(t AS DATE) AS day, count(*) FILTER (WHERE in_csv) AS csv_times,
       count(*) FILTER (WHERE in_table) AS table_times,
       count(*) FILTER (WHERE in_csv AND NOT in_table) AS only_in_csv,
       count(*) FILTER (WHERE in_table AND NOT in_csv) AS only_in_table
FROM u GROUP BY 1
