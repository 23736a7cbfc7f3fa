-- Anomalies and mean delay per hour of day; a null time is its own group.
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  CAST(round(CAST(avg(delay_min) AS DECIMAL(28, 9)), 1) AS DOUBLE) AS avg_delay
FROM scored_events GROUP BY 1 ORDER BY 1 NULLS LAST
