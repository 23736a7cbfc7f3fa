-- Valid messages scored by the rolling rule, threshold 3.0.
WITH d AS ({message_decode}),
src_in AS (SELECT route AS k, CAST(3.0 AS DOUBLE) AS t, msg_id AS seq, delay_min AS x FROM d),
s AS ({rolling_scan})
SELECT d.msg_id, d.ts, d.route, d.station, d.delay_min, d.weather, d.event, d.injected,
       s.z AS zscore, s.a AS is_anomaly
FROM d JOIN s ON s.k = d.route AND s.seq = d.msg_id
