-- Events with both clocks and their rate from first publish to last scoring.
SELECT events, seconds, CASE WHEN seconds > 0 THEN events / seconds END AS events_per_sec FROM (
  SELECT count(*) AS events, (max(scored_at_ms) - min(produced_at_ms)) / 1000.0 AS seconds
  FROM scored_events WHERE produced_at_ms IS NOT NULL AND scored_at_ms IS NOT NULL
)
