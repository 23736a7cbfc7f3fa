-- The 15 latest anomalies by event time (null time first), ties to the larger id.
SELECT id, ts, route, station, delay_min, CAST(round(CAST(zscore AS DECIMAL(28, 9)), 2) AS DOUBLE) AS zscore
FROM scored_events WHERE is_anomaly ORDER BY ts DESC NULLS FIRST, id DESC LIMIT 15
