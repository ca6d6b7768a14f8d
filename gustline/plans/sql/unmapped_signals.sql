-- Map keys without a label, with their number of entries.
WITH entries AS (SELECT unnest(map_keys(signals)) AS signal_name FROM signal_records)
SELECT e.signal_name, count(*) AS entries
FROM entries e LEFT JOIN signal_names n ON e.signal_name = n.sig_name
WHERE n.sig_mapping_name IS NULL GROUP BY e.signal_name
