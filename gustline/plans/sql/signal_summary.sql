-- Profile of every signal name: entries, nulls, unreadable texts, numeric range.
WITH entries AS (
  SELECT unnest(map_keys(signals)) AS signal_name, unnest(map_values(signals)) AS signal_value
  FROM signal_records
), n AS (SELECT signal_name, signal_value, CASE WHEN regexp_full_match(trim(signal_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(signal_value) AS FLOAT) END AS v FROM entries)
SELECT signal_name, count(*) AS entries,
       count(*) FILTER (WHERE signal_value IS NULL) AS null_values,
       count(*) FILTER (WHERE signal_value IS NOT NULL AND v IS NULL) AS non_numeric,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM n GROUP BY signal_name
