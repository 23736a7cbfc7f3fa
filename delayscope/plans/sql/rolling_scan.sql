-- The rolling rule as a recursive scan over the CTE src_in (k, t, seq, x): key, threshold,
-- arrival order and value. Each step scores the next row of a key against the list of
-- its last 500 accepted values and appends the value unless it was flagged.
WITH RECURSIVE src AS (
  SELECT k, t, seq, x, row_number() OVER (PARTITION BY k, t ORDER BY seq) AS rn FROM src_in
),
scan AS (
  SELECT k, t, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS DOUBLE) AS z,
         CAST(NULL AS BOOLEAN) AS a, CAST([] AS DOUBLE[]) AS base
  FROM (SELECT DISTINCT k, t FROM src)
  UNION ALL
  SELECT k, t, rn, seq, z, z > t AS a,
         CASE WHEN z > t THEN base ELSE list_append(base, x)[-500:] END AS base
  FROM (
    SELECT s.k, s.t, s.rn, s.seq, s.x, p.base,
      CASE WHEN len(p.base) < 30 THEN 0.0
           WHEN list_var_pop(p.base) <= 1e-12 * list_avg(list_transform(p.base, lambda v: v * v)) THEN 0.0
           ELSE (s.x - list_avg(p.base)) / sqrt(list_var_pop(p.base)) END AS z
    FROM scan p JOIN src s ON s.k = p.k AND s.t = p.t AND s.rn = p.rn + 1
  )
)
SELECT * FROM scan WHERE rn > 0
