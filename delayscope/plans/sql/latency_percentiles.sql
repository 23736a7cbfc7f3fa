-- Exact interpolated median and 95th percentile of the latency.
SELECT quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95 FROM scored_events
