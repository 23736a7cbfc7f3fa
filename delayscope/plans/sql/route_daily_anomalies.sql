-- Daily events, anomalies and mean delay per route.
SELECT route, CAST(ts AS DATE) AS day, count(*) AS events, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  avg(delay_min) AS avg_delay
FROM scored_events WHERE route IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
