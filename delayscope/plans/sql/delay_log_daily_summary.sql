-- Daily incidents, total delay minutes and delayed incidents per line.
SELECT route, CAST(ts AS DATE) AS day, count(*) AS incidents, sum(delay_min) AS delay_total,
  count(*) FILTER (WHERE delay_min > 0) AS delayed
FROM ({delay_log_import}) GROUP BY ALL
