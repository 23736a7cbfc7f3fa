-- Hour key to weather category; the latest fetch wins, then the last position.
WITH e AS (
  SELECT substr(hour_text, 1, 13) AS hour_key,
    CASE WHEN coalesce(snowfall, 0) > 0 OR coalesce(weather_code, 0) IN (71, 73, 75, 77, 85, 86) THEN 'snow'
         WHEN coalesce(precipitation, 0) > 0
              OR coalesce(weather_code, 0) IN (51, 53, 55, 61, 63, 65, 80, 81, 82, 95) THEN 'rain'
         ELSE 'clear' END AS category,
    fetch_id, fetched_at, pos
  FROM ({weather_archive_flatten}) WHERE hour_text IS NOT NULL
)
SELECT hour_key, category, fetch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_key ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn FROM e
) WHERE rn = 1
