-- The ten hotspots with the most anomalies, numbered.
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, station) AS INTEGER) AS position,
  station, anomalies, rate, avg_delay
FROM ({hotspots}) ORDER BY anomalies DESC, station LIMIT 10
