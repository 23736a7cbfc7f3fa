-- Confusion counts, precision and recall of the stored verdicts.
SELECT tp, fp, fn, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall FROM (
  SELECT count(*) FILTER (WHERE is_anomaly AND injected) AS tp,
         count(*) FILTER (WHERE is_anomaly AND NOT injected) AS fp,
         count(*) FILTER (WHERE NOT is_anomaly AND injected) AS fn
  FROM scored_events
)
