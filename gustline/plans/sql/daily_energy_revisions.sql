-- Each day's energy after every producer run that added readings to it.
WITH typed AS (
  SELECT *,
         TRY_CAST(nullif(regexp_extract(trim(signals['LV_ActivePower']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS power,
         TRY_CAST(nullif(regexp_extract(trim(signals['Theoretical_Power_Curve']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS theoretical,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Speed']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS speed,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Direction']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS direction
  FROM signal_records
), readings AS (
  SELECT signal_ts, power, min(create_ts) AS known FROM typed
  WHERE signal_ts IS NOT NULL AND create_ts IS NOT NULL AND power IS NOT NULL GROUP BY signal_ts, power, theoretical, speed, direction
), runs AS (
  SELECT CAST(signal_ts AT TIME ZONE 'UTC' AS DATE) AS day, known AS create_ts, count(*) AS added_readings, sum(CAST(power AS DOUBLE)) AS added
  FROM readings GROUP BY ALL
)
SELECT day, create_ts, added_readings, sum(added) OVER (PARTITION BY day ORDER BY create_ts) / 6 AS delivered_kwh FROM runs
