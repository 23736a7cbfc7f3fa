-- Imported delay-log events with the weather of their hour and the calendar event of their day.
SELECT i.log_row, i.ts, i.route, i.station, i.delay_min, coalesce(w.category, 'unknown') AS weather,
  c.event_name AS event, i.injected
FROM ({delay_log_import}) i
LEFT JOIN ({weather_lookup_refresh}) w ON w.hour_key = strftime(i.ts, '%Y-%m-%dT%H')
LEFT JOIN ({calendar_lookup_load}) c ON c.day = CAST(i.ts AS DATE)
