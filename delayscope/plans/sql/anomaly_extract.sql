-- The anomalies-only slice of the scored table.
SELECT * FROM scored_events WHERE is_anomaly
