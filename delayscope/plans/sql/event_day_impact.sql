-- Anomaly rate per event name, all regular days together.
SELECT coalesce(event, 'Regular day') AS event, count(*) AS events, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  ((2000 * count(*) FILTER (WHERE is_anomaly) + count(*)) // (2 * count(*))) / 10.0 AS anomaly_pct
FROM scored_events GROUP BY 1 ORDER BY anomaly_pct DESC, event
