-- Per route: messages flagged by both detectors, by the rolling one only, by the batch one only.
WITH r AS ({rolling_zscore}), b AS ({batch_zscore})
SELECT r.route, count(*) AS events,
  count(*) FILTER (WHERE r.is_anomaly AND b.is_anomaly) AS both,
  count(*) FILTER (WHERE r.is_anomaly AND NOT b.is_anomaly) AS rolling_only,
  count(*) FILTER (WHERE NOT r.is_anomaly AND b.is_anomaly) AS batch_only
FROM r JOIN b USING (msg_id) GROUP BY r.route
