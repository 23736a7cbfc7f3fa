-- Confusion counts of the rolling detector at thresholds 2.0, 2.5 and 3.0, one pass each.
WITH d AS ({message_decode}),
src_in AS (
  SELECT route AS k, v.t, msg_id AS seq, delay_min AS x
  FROM d, (VALUES (CAST(2.0 AS DOUBLE)), (2.5), (3.0)) v(t)
),
s AS ({rolling_scan})
SELECT s.t AS threshold,
  count(*) FILTER (WHERE s.a AND d.injected) AS tp,
  count(*) FILTER (WHERE s.a AND NOT d.injected) AS fp,
  count(*) FILTER (WHERE NOT s.a AND d.injected) AS fn,
  (count(*) FILTER (WHERE s.a AND d.injected)) / greatest(count(*) FILTER (WHERE s.a), 1) AS precision,
  (count(*) FILTER (WHERE s.a AND d.injected)) / greatest(count(*) FILTER (WHERE d.injected), 1) AS recall
FROM s JOIN d ON d.route = s.k AND d.msg_id = s.seq GROUP BY s.t
