-- Local hours of the message span missing from the lookup. The hour the clocks skip
-- (02:00 on the second Sunday of March, North American rule) counts only if a message carries it.
WITH d AS (SELECT ts FROM ({message_decode})),
span AS (
  SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS h FROM d
),
hours AS (
  SELECT strftime(h, '%Y-%m-%dT%H') AS hour_key FROM span
  WHERE NOT (month(h) = 3 AND dayofweek(h) = 0 AND day(h) BETWEEN 8 AND 14 AND hour(h) = 2)
  UNION SELECT strftime(ts, '%Y-%m-%dT%H') FROM d
),
per AS (SELECT strftime(ts, '%Y-%m-%dT%H') AS hour_key, count(*) AS messages FROM d GROUP BY 1)
SELECT h.hour_key, coalesce(p.messages, 0) AS messages
FROM hours h LEFT JOIN per p USING (hour_key)
WHERE h.hour_key NOT IN (SELECT hour_key FROM ({weather_lookup_refresh}))
