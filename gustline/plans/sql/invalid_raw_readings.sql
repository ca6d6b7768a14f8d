-- Raw lines with an unusable time or measure, with the reason.
SELECT * FROM (
  SELECT date_time, lv_activepower_kw, wind_speed_ms, theoretical_power_curve_kwh, wind_direction_deg,
    CASE WHEN date_time IS NULL OR NOT regexp_full_match(date_time, '[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}')
              OR try_strptime(date_time, '%d %m %Y %H:%M') IS NULL THEN 'bad_time'
         WHEN (lv_activepower_kw IS NOT NULL AND NOT regexp_full_match(trim(lv_activepower_kw), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           OR (wind_speed_ms IS NOT NULL AND NOT regexp_full_match(trim(wind_speed_ms), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           OR (theoretical_power_curve_kwh IS NOT NULL AND NOT regexp_full_match(trim(theoretical_power_curve_kwh), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           OR (wind_direction_deg IS NOT NULL AND NOT regexp_full_match(trim(wind_direction_deg), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           THEN 'bad_value' END AS reason
  FROM raw_readings
) WHERE reason IS NOT NULL
