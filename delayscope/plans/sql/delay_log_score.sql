-- Rolling scores of the imported delay-log events in file order, threshold 3.0.
WITH i AS ({delay_log_import}),
src_in AS (SELECT route AS k, CAST(3.0 AS DOUBLE) AS t, log_row AS seq, delay_min AS x FROM i),
s AS ({rolling_scan})
SELECT s.seq AS log_row, s.k AS route, s.z AS zscore, s.a AS is_anomaly FROM s
