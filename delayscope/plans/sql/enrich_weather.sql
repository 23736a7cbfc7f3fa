-- Weather category of each valid message's exact local hour, 'unknown' when missing.
SELECT d.msg_id, strftime(d.ts, '%Y-%m-%dT%H') AS hour_key, coalesce(w.category, 'unknown') AS weather_lookup
FROM ({message_decode}) d LEFT JOIN ({weather_lookup_refresh}) w ON w.hour_key = strftime(d.ts, '%Y-%m-%dT%H')
