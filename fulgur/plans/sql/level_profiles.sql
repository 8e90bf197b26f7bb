-- One row per cell-hour with each level variable as a list over levels 64..137 (null where absent).
WITH ml AS (SELECT DISTINCT ts, longitude, latitude, level, ciwc, clwc, crwc, cswc, q, t, u, v,
                   CASE WHEN isnan(w) THEN NULL ELSE w END AS w FROM model_levels),
k AS (SELECT DISTINCT ts, longitude, latitude FROM ml),
g AS (SELECT k.*, l.level FROM k CROSS JOIN (SELECT unnest(range(64, 138)) AS level) l),
j AS (SELECT g.ts, g.longitude, g.latitude, g.level, ml.level AS present, ciwc, clwc, crwc, cswc, q, t, u, v, w
      FROM g LEFT JOIN ml ON ml.ts = g.ts AND ml.longitude = g.longitude AND ml.latitude = g.latitude AND ml.level = g.level)
SELECT ts, longitude, latitude, count(present)::INTEGER AS n_levels,
  list(ciwc ORDER BY level) AS ciwc, list(clwc ORDER BY level) AS clwc, list(crwc ORDER BY level) AS crwc,
  list(cswc ORDER BY level) AS cswc, list(q ORDER BY level) AS q, list(t ORDER BY level) AS t,
  list(u ORDER BY level) AS u, list(v ORDER BY level) AS v, list(w ORDER BY level) AS w
FROM j GROUP BY ts, longitude, latitude
