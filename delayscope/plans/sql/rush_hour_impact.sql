-- Anomaly rate and mean delay in rush hours against other hours.
SELECT hour(ts) IN (7, 8, 9, 16, 17, 18) AS rush, count(*) AS events, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  ((2000 * count(*) FILTER (WHERE is_anomaly) + count(*)) // (2 * count(*))) / 10.0 AS rate,
  avg(delay_min) AS avg_delay
FROM scored_events GROUP BY 1
