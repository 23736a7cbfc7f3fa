-- Valid messages timed earlier than an earlier-arrived message of the same route.
SELECT msg_id, route, ts, prior_max_ts, epoch_us(prior_max_ts - ts) / 1e6 AS lateness_seconds FROM (
  SELECT msg_id, route, ts,
    max(ts) OVER (PARTITION BY route ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM ({message_decode})
) WHERE ts < prior_max_ts
