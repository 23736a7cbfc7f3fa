-- Valid messages whose (route, station) pair is not in the network table.
SELECT d.msg_id, d.route, d.station FROM ({message_decode}) d
WHERE NOT EXISTS (SELECT 1 FROM route_stops s WHERE s.route = d.route AND s.station = d.station)
