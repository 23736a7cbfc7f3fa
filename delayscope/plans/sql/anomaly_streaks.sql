-- Runs of consecutive rolling anomalies per route (gaps and islands over arrival order).
WITH r AS ({rolling_zscore}),
s AS (SELECT *, row_number() OVER (PARTITION BY route ORDER BY msg_id) AS pos FROM r),
a AS (SELECT *, pos - row_number() OVER (PARTITION BY route ORDER BY msg_id) AS run FROM s WHERE is_anomaly)
SELECT route, min(msg_id) AS start_msg_id, max(msg_id) AS end_msg_id, arg_min(ts, msg_id) AS start_ts,
  arg_max(ts, msg_id) AS end_ts, count(*) AS length, max(zscore) AS max_zscore
FROM a GROUP BY route, run
