-- Planted-anomaly rate per (watch list, rush hour, weather, event day) cell.
SELECT coalesce(station IN (SELECT station FROM watch_stations), false) AS on_watch,
  hour(ts) IN (7, 8, 9, 16, 17, 18) AS rush, weather, event IS NOT NULL AS event_day,
  count(*) AS events, count(*) FILTER (WHERE injected) AS injected,
  count(*) FILTER (WHERE injected) / count(*) AS injected_rate
FROM ({message_decode}) GROUP BY ALL
