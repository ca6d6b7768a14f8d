-- Delivered and theoretical power per 0.5 m/s wind-speed bin.
WITH w AS (
  SELECT CASE WHEN map_contains(signals, 'Wind_Speed') THEN signals['Wind_Speed'] END AS ws,
         CASE WHEN map_contains(signals, 'LV_ActivePower') THEN signals['LV_ActivePower'] END AS ap,
         CASE WHEN map_contains(signals, 'Theoretical_Power_Curve') THEN signals['Theoretical_Power_Curve'] END AS tp
  FROM signal_records
), n AS (
  SELECT CASE WHEN regexp_full_match(trim(ws), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ws) AS FLOAT) END AS wind,
         CASE WHEN regexp_full_match(trim(ap), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ap) AS FLOAT) END AS power,
         CASE WHEN regexp_full_match(trim(tp), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tp) AS FLOAT) END AS theoretical
  FROM w
)
SELECT CAST(floor(CAST(wind AS DOUBLE) / 0.5) * 0.5 AS DOUBLE) AS bin_start, count(*) AS readings,
       avg(power) AS avg_active_power, avg(theoretical) AS avg_theoretical_power
FROM n WHERE wind IS NOT NULL AND power IS NOT NULL GROUP BY 1
