-- One row per table row with the four measures as 32-bit floats.
WITH w AS (
  SELECT signal_ts, create_ts,
         CASE WHEN map_contains(signals, 'LV_ActivePower') THEN signals['LV_ActivePower'] END AS a,
         CASE WHEN map_contains(signals, 'Wind_Speed') THEN signals['Wind_Speed'] END AS w,
         CASE WHEN map_contains(signals, 'Theoretical_Power_Curve') THEN signals['Theoretical_Power_Curve'] END AS t,
         CASE WHEN map_contains(signals, 'Wind_Direction') THEN signals['Wind_Direction'] END AS d
  FROM signal_records
)
SELECT signal_ts, create_ts,
  CASE WHEN regexp_full_match(trim(a), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(a) AS FLOAT) END AS active_power,
  CASE WHEN regexp_full_match(trim(w), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(w) AS FLOAT) END AS wind_speed,
  CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(t) AS FLOAT) END AS theoretical_power,
  CASE WHEN regexp_full_match(trim(d), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(d) AS FLOAT) END AS wind_direction
FROM w
