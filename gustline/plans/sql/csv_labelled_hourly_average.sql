-- Labelled hourly averages straight from the raw lines.
WITH t AS (
  SELECT CAST(hour(CASE WHEN regexp_full_match(date_time, '[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}')
                   THEN try_strptime(date_time, '%d %m %Y %H:%M') END) AS INTEGER) AS hour,
         lv_activepower_kw, wind_speed_ms, theoretical_power_curve_kwh, wind_direction_deg
  FROM raw_readings
), entries AS (
  SELECT hour, 'LV_ActivePower' AS signal_name, lv_activepower_kw AS signal_value FROM t
  UNION ALL SELECT hour, 'Wind_Speed', wind_speed_ms FROM t
  UNION ALL SELECT hour, 'Theoretical_Power_Curve', theoretical_power_curve_kwh FROM t
  UNION ALL SELECT hour, 'Wind_Direction', wind_direction_deg FROM t
), averages AS (
  SELECT hour, signal_name, avg(CASE WHEN regexp_full_match(trim(signal_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(signal_value) AS FLOAT) END) AS avg_signal_value FROM entries GROUP BY hour, signal_name
)
SELECT a.hour, n.sig_mapping_name AS descriptive_signal_name, a.avg_signal_value
FROM averages a LEFT JOIN signal_names n ON a.signal_name = n.sig_name
