-- Generation band of every LV_ActivePower entry.
WITH e AS (
  SELECT 'LV_ActivePower' AS signal_name, signals['LV_ActivePower'] AS signal_value
  FROM signal_records WHERE map_contains(signals, 'LV_ActivePower')
), n AS (SELECT *, CASE WHEN regexp_full_match(trim(signal_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(signal_value) AS FLOAT) END AS p FROM e)
SELECT signal_name, signal_value,
       CASE WHEN p < 200 THEN 'Low' WHEN p < 600 THEN 'Medium' WHEN p < 1000 THEN 'High'
            WHEN p >= 1000 THEN 'Exceptional' END AS generation_indicator
FROM n
