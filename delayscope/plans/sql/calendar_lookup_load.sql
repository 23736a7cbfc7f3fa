-- Calendar days whose key is a zero-padded real date, with their names.
SELECT CAST(day_key AS DATE) AS day, event_name FROM calendar_days
WHERE regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(day_key AS DATE) IS NOT NULL
  AND event_name IS NOT NULL
