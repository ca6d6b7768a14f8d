-- Each raw line's time text and its UTC instant, null when unusable.
SELECT date_time,
       CASE WHEN regexp_full_match(date_time, '[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(date_time, '%d %m %Y %H:%M') END AT TIME ZONE 'UTC' AS signal_ts
FROM raw_readings
