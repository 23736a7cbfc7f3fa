-- Per route after all messages: counts and the held baseline's size, mean and deviation.
WITH d AS ({message_decode}),
src_in AS (SELECT route AS k, CAST(3.0 AS DOUBLE) AS t, msg_id AS seq, delay_min AS x FROM d),
s AS ({rolling_scan}),
last AS (SELECT k, base FROM (SELECT k, base, row_number() OVER (PARTITION BY k ORDER BY rn DESC) AS r FROM s) WHERE r = 1)
SELECT s.k AS route, count(*) AS events, count(*) FILTER (WHERE s.a) AS anomalies,
  CAST(len(any_value(l.base)) AS INTEGER) AS baseline_n, list_avg(any_value(l.base)) AS baseline_mean,
  sqrt(list_var_pop(any_value(l.base))) AS baseline_std
FROM s JOIN last l USING (k) GROUP BY s.k
