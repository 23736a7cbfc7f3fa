-- Anomaly rate per weather category.
SELECT weather, count(*) AS events, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  ((2000 * count(*) FILTER (WHERE is_anomaly) + count(*)) // (2 * count(*))) / 10.0 AS anomaly_pct
FROM scored_events GROUP BY weather ORDER BY anomaly_pct DESC, weather
