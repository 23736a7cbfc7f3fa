-- Each valid message against its route's mean and sample deviation over the whole table.
SELECT msg_id, ts, route, station, delay_min, weather, event, injected, z AS zscore, z > 2.5 AS is_anomaly FROM (
  SELECT *, CASE WHEN sd > 0 THEN (delay_min - mean) / sd ELSE 0.0 END AS z FROM (
    SELECT *, avg(delay_min) OVER (PARTITION BY route) AS mean,
           stddev_samp(delay_min) OVER (PARTITION BY route) AS sd
    FROM ({message_decode})
  )
)
