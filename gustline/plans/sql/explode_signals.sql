-- One row per map entry of every table row.
SELECT signal_ts, unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS signal_value
FROM signal_records
