-- Each reading once, typed, with its producer runs and number of copies.
WITH typed AS (
  SELECT signal_ts, create_ts,
         TRY_CAST(nullif(regexp_extract(trim(CASE WHEN map_contains(signals, 'LV_ActivePower') THEN signals['LV_ActivePower'] ELSE signals['LV ActivePower (kW)'] END), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS active_power,
         TRY_CAST(nullif(regexp_extract(trim(CASE WHEN map_contains(signals, 'Wind_Speed') THEN signals['Wind_Speed'] ELSE signals['Wind Speed (m/s)'] END), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS wind_speed,
         TRY_CAST(nullif(regexp_extract(trim(CASE WHEN map_contains(signals, 'Theoretical_Power_Curve') THEN signals['Theoretical_Power_Curve'] ELSE signals['Theoretical_Power_Curve (KWh)'] END), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS theoretical_power,
         TRY_CAST(nullif(regexp_extract(trim(CASE WHEN map_contains(signals, 'Wind_Direction') THEN signals['Wind_Direction'] ELSE signals['Wind Direction (°)'] END), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS wind_direction
  FROM signal_records WHERE signal_ts IS NOT NULL
)
SELECT CAST(signal_ts AT TIME ZONE 'UTC' AS DATE) AS reading_date, signal_ts, active_power, wind_speed, theoretical_power, wind_direction,
       min(create_ts) AS first_create_ts, max(create_ts) AS last_create_ts, count(*) AS copies
FROM typed WHERE coalesce(active_power, wind_speed, theoretical_power, wind_direction) IS NOT NULL
GROUP BY ALL
