-- Per (route, station) pair: events, anomalies, rate, mean delay and membership in the network.
SELECT route, station, count(*) AS events, count(*) FILTER (WHERE is_anomaly) AS anomalies,
  ((2000 * count(*) FILTER (WHERE is_anomaly) + count(*)) // (2 * count(*))) / 10.0 AS rate,
  CAST(round(CAST(avg(delay_min) AS DECIMAL(28, 9)), 1) AS DOUBLE) AS avg_delay,
  EXISTS (SELECT 1 FROM route_stops s WHERE s.route = e.route AND s.station = e.station) AS on_route
FROM scored_events e WHERE route IS NOT NULL AND station IS NOT NULL
GROUP BY route, station
ORDER BY anomalies DESC, route, station
