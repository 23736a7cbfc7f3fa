-- Expected anomaly rate of each valid message from its context.
WITH c AS (
  SELECT d.msg_id, coalesce(d.station IN (SELECT station FROM watch_stations), false) AS on_watch,
    hour(d.ts) IN (7, 8, 9, 16, 17, 18) AS rush,
    coalesce(w.category, 'unknown') AS weather_lookup, k.event_name AS event_lookup
  FROM ({message_decode}) d
  LEFT JOIN ({weather_lookup_refresh}) w ON w.hour_key = strftime(d.ts, '%Y-%m-%dT%H')
  LEFT JOIN ({calendar_lookup_load}) k ON k.day = CAST(d.ts AS DATE)
)
SELECT msg_id, on_watch, rush, weather_lookup, event_lookup,
  least(0.9, (CASE WHEN on_watch THEN 0.08 ELSE 0.02 END)
             * (CASE WHEN rush THEN 2.0 ELSE 1.0 END)
             * (CASE weather_lookup WHEN 'snow' THEN 2.0 WHEN 'rain' THEN 1.4 ELSE 1.0 END)
             * (CASE WHEN event_lookup IS NOT NULL THEN 1.6 ELSE 1.0 END)) AS risk
FROM c
