-- Per-route confusion counts of the rolling detector against the planted label.
SELECT route, count(*) AS events,
  count(*) FILTER (WHERE is_anomaly AND injected) AS tp,
  count(*) FILTER (WHERE is_anomaly AND NOT injected) AS fp,
  count(*) FILTER (WHERE NOT is_anomaly AND injected) AS fn,
  (count(*) FILTER (WHERE is_anomaly AND injected)) / greatest(count(*) FILTER (WHERE is_anomaly), 1) AS precision,
  (count(*) FILTER (WHERE is_anomaly AND injected)) / greatest(count(*) FILTER (WHERE injected), 1) AS recall
FROM ({rolling_zscore}) GROUP BY route
