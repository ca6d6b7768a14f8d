-- The table as stored.
SELECT signal_date, signal_ts, create_date, create_ts, signals FROM signal_records
