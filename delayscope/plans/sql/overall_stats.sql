-- Total rows, anomalies and mean latency rounded to a whole number.
SELECT count(*) AS total, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  CAST(round(CAST(avg(latency_ms) AS DECIMAL(28, 9)), 0) AS DOUBLE) AS avg_latency_ms
FROM scored_events
