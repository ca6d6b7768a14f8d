-- Energy delivered and expected per month and in total, each reading counted once.
WITH typed AS (
  SELECT *,
         TRY_CAST(nullif(regexp_extract(trim(signals['LV_ActivePower']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS power,
         TRY_CAST(nullif(regexp_extract(trim(signals['Theoretical_Power_Curve']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS theoretical,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Speed']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS speed,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Direction']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS direction
  FROM signal_records
), readings AS (
  SELECT DISTINCT signal_ts, power, theoretical, speed, direction
  FROM typed WHERE signal_ts IS NOT NULL AND power IS NOT NULL AND theoretical IS NOT NULL
)
SELECT CAST(date_trunc('month', signal_ts AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS readings,
       sum(CAST(power AS DOUBLE)) / 6 AS delivered_kwh, sum(CAST(theoretical AS DOUBLE)) / 6 AS expected_kwh,
       CASE WHEN sum(theoretical) <> 0 THEN sum(CAST(power AS DOUBLE)) / sum(CAST(theoretical AS DOUBLE)) END AS performance
FROM readings GROUP BY ROLLUP (1)
HAVING count(*) > 0
