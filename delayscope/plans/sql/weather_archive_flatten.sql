-- One row per fetch and position up to the shortest of the four hourly arrays.
WITH a AS (
  SELECT fetch_id, fetched_at,
    coalesce(hourly.time, []) AS t, coalesce(hourly.snowfall, []) AS s,
    coalesce(hourly.precipitation, []) AS p, coalesce(hourly.weather_code, []) AS c
  FROM weather_archive
), n AS (
  SELECT *, least(len(t), len(s), len(p), len(c)) AS n FROM a
)
SELECT fetch_id, CAST(i - 1 AS INTEGER) AS pos, fetched_at, t[i] AS hour_text, s[i] AS snowfall,
       p[i] AS precipitation, c[i] AS weather_code
FROM n, range(1, n + 1) r(i)
