-- LV_ActivePower entries per UTC day of signal_ts and generation band.
WITH e AS (
  SELECT CAST(signal_ts AT TIME ZONE 'UTC' AS DATE) AS day, signals['LV_ActivePower'] AS signal_value
  FROM signal_records WHERE map_contains(signals, 'LV_ActivePower')
), n AS (SELECT day, CASE WHEN regexp_full_match(trim(signal_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(signal_value) AS FLOAT) END AS p FROM e)
SELECT day,
       CASE WHEN p < 200 THEN 'Low' WHEN p < 600 THEN 'Medium' WHEN p < 1000 THEN 'High'
            WHEN p >= 1000 THEN 'Exceptional' END AS generation_indicator,
       count(*) AS readings
FROM n GROUP BY 1, 2
