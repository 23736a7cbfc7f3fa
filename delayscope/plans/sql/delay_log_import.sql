-- Valid delay-log rows as events.
SELECT log_row, CAST(day AS TIMESTAMP) + to_minutes(minute_of_day) AS ts, line AS route, station,
  delay AS delay_min, 'unknown' AS weather, CAST(NULL AS VARCHAR) AS event, false AS injected
FROM ({delay_log_parsed}) WHERE reason IS NULL
