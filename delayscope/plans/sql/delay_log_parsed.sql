-- Delay-log rows with their first failing check (null when valid) and the event fields.
SELECT *,
  CASE WHEN day IS NULL THEN 'bad_date'
       WHEN NOT coalesce(time_ok, false) THEN 'bad_time'
       WHEN line IS NULL OR line = '' THEN 'missing_line'
       WHEN delay IS NULL OR isinf(delay) THEN 'bad_delay' END AS reason
FROM (
  SELECT log_row, source_file, line, station,
    CASE WHEN regexp_full_match(substr(log_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(substr(log_date, 1, 10) AS DATE) END AS day,
    regexp_full_match(log_time, '[0-9]{1,2}:[0-9]{1,2}')
      AND try_cast(split_part(log_time, ':', 1) AS INTEGER) <= 23
      AND try_cast(split_part(log_time, ':', 2) AS INTEGER) <= 59 AS time_ok,
    CASE WHEN regexp_full_match(log_time, '[0-9]{1,2}:[0-9]{1,2}')
         THEN try_cast(split_part(log_time, ':', 1) AS INTEGER) * 60
              + try_cast(split_part(log_time, ':', 2) AS INTEGER) END AS minute_of_day,
    CASE WHEN regexp_full_match(regexp_replace(min_delay, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(regexp_replace(min_delay, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS delay
  FROM delay_log_rows
)
