-- Covered and missing 10-minute slots of every UTC day between the first and last reading.
WITH slots AS (
  SELECT DISTINCT time_bucket(INTERVAL 10 MINUTE, signal_ts AT TIME ZONE 'UTC') AS slot
  FROM signal_records WHERE signal_ts IS NOT NULL
), per_day AS (
  SELECT CAST(slot AS DATE) AS day, count(*) AS covered FROM slots GROUP BY 1
), spine AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT min(day) AS lo, max(day) AS hi FROM per_day) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE b.lo IS NOT NULL
)
SELECT s.day, coalesce(p.covered, 0) AS covered_slots, 144 - coalesce(p.covered, 0) AS missing_slots
FROM spine s LEFT JOIN per_day p ON s.day = p.day
