-- Anomaly rate per hour of day and weather.
SELECT CAST(hour(ts) AS INTEGER) AS hour, weather, count(*) AS events, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  ((2000 * count(*) FILTER (WHERE is_anomaly) + count(*)) // (2 * count(*))) / 10.0 AS rate
FROM scored_events GROUP BY 1, 2
