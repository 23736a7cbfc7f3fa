-- Station hotspots with coordinates; rate is 100 * anomalies / events rounded half up exactly.
SELECT g.station, events, anomalies,
  ((2000 * anomalies + events) // (2 * events)) / 10.0 AS rate,
  CAST(round(CAST(avg_d AS DECIMAL(28, 9)), 1) AS DOUBLE) AS avg_delay, c.lat, c.lon
FROM (
  SELECT station, count(*) AS events, count(*) FILTER (WHERE is_anomaly) AS anomalies, avg(delay_min) AS avg_d
  FROM scored_events GROUP BY station
) g JOIN station_coords c ON c.station = g.station
ORDER BY anomalies DESC, g.station
