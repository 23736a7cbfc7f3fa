-- Marker radius and hue of each hotspot, scaled to the largest count and rate.
SELECT station, anomalies, rate,
  8 + 22 * anomalies / greatest(max(anomalies) OVER (), 1) AS radius,
  120 * (1 - least(rate / greatest(max(rate) OVER (), 1), 1)) AS hue
FROM ({hotspots})
