-- Whether each valid message's station is on the watch list.
SELECT d.msg_id, d.station, coalesce(d.station IN (SELECT station FROM watch_stations), false) AS on_watch
FROM ({message_decode}) d
