-- Anomaly rate at watch-list stations against all others.
SELECT on_watch, count(*) AS events, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  ((2000 * count(*) FILTER (WHERE is_anomaly) + count(*)) // (2 * count(*))) / 10.0 AS rate
FROM (SELECT *, coalesce(station IN (SELECT station FROM watch_stations), false) AS on_watch FROM scored_events)
GROUP BY on_watch
