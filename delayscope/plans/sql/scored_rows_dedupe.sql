-- One row per group of rows equal in every column but id, keeping the smallest id.
SELECT min(id) AS id, ts, route, station, delay_min, weather, event, zscore, is_anomaly, injected,
  latency_ms, produced_at_ms, scored_at_ms
FROM scored_events GROUP BY ALL
