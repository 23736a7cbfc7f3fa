-- Valid messages as typed events, one row per message id.
SELECT DISTINCT msg_id, ts, route, station, delay_min, weather, event, injected, produced_at_ms
FROM ({parsed_messages}) WHERE reason IS NULL
