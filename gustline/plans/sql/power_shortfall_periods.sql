-- Runs of consecutive ten-minute slots in which less than nine tenths of the expected power was delivered.
WITH typed AS (
  SELECT *,
         TRY_CAST(nullif(regexp_extract(trim(signals['LV_ActivePower']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS power,
         TRY_CAST(nullif(regexp_extract(trim(signals['Theoretical_Power_Curve']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS theoretical,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Speed']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS speed,
         TRY_CAST(nullif(regexp_extract(trim(signals['Wind_Direction']), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '') AS FLOAT) AS direction
  FROM signal_records
), slots AS (
  SELECT time_bucket(INTERVAL 10 MINUTES, signal_ts) AS slot, avg(power) AS delivered, avg(theoretical) AS expected
  FROM typed WHERE signal_ts IS NOT NULL AND power IS NOT NULL AND theoretical IS NOT NULL GROUP BY 1
), short AS (
  SELECT *, slot - row_number() OVER (ORDER BY slot) * INTERVAL 10 MINUTES AS run
  FROM slots WHERE expected >= 200 AND delivered < 0.9 * expected
)
SELECT min(slot) AS start_ts, max(slot) + INTERVAL 10 MINUTES AS end_ts, count(*) AS slots,
       sum((expected - delivered) / 6) AS lost_energy_kwh
FROM short GROUP BY run
