-- Readings and mean power by wind direction (twelve sectors) and strength (steps of 5 m/s).
WITH typed AS (
  SELECT *,
         TRY_CAST(nullif(regexp_extract(trim(signals['LV_ActivePower']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS power,
         TRY_CAST(nullif(regexp_extract(trim(signals['Theoretical_Power_Curve']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS theoretical,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Speed']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS speed,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Direction']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS direction
  FROM signal_records
)
SELECT CAST(CAST(floor((CAST(direction AS DOUBLE) + 15) / 30) AS INTEGER) % 12 * 30 AS INTEGER) AS sector_deg,
       CAST(floor(speed / 5) * 5 AS INTEGER) AS speed_from, count(*) AS readings,
       count(*) / sum(count(*)) OVER () AS share, avg(power) AS avg_active_power
FROM typed WHERE direction BETWEEN 0 AND 360 AND speed >= 0 GROUP BY 1, 2
