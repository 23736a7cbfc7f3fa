-- Stations (a null station included) that have no coordinates, with their traffic.
SELECT station, count(*) AS events, count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM scored_events s
WHERE NOT EXISTS (SELECT 1 FROM station_coords c WHERE c.station = s.station)
GROUP BY station
