-- Readings outside one and a half quartile distances around the quartiles of power at their wind speed.
WITH typed AS (
  SELECT *,
         TRY_CAST(nullif(regexp_extract(trim(signals['LV_ActivePower']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS power,
         TRY_CAST(nullif(regexp_extract(trim(signals['Theoretical_Power_Curve']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS theoretical,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Speed']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS speed,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Direction']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS direction
  FROM signal_records
), placed AS (
  SELECT signal_ts, speed, power, floor(CAST(speed AS DOUBLE) / 0.5) AS bin,
         row_number() OVER (PARTITION BY floor(CAST(speed AS DOUBLE) / 0.5) ORDER BY power) AS place, count(*) OVER (PARTITION BY floor(CAST(speed AS DOUBLE) / 0.5)) AS n
  FROM typed WHERE speed IS NOT NULL AND power IS NOT NULL
), quartiles AS (
  SELECT bin, CAST(max(power) FILTER (place = ceil(n / 4)) AS DOUBLE) AS q1, CAST(max(power) FILTER (place = ceil(3 * n / 4)) AS DOUBLE) AS q3
  FROM placed GROUP BY bin
), limits AS (
  SELECT bin, q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit FROM quartiles
)
SELECT signal_ts, speed AS wind_speed, power AS active_power, lower_limit, upper_limit
FROM placed JOIN limits USING (bin) WHERE power < lower_limit OR power > upper_limit
