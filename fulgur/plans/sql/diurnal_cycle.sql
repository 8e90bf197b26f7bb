-- Rates per hour and region: means per cell and hour first, then the plain mean of cells.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
val AS (SELECT output, target FROM ns WHERE split = 'val'),
val_pos AS (SELECT (count(*) - 1) * (1 - avg(target)) AS p FROM val),
val_ranked AS (SELECT output, row_number() OVER (ORDER BY output) - 1 AS rk FROM val),
thr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS t FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN output END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN output END) AS hi, any_value(p) AS p
    FROM val_ranked, val_pos)), bs AS (SELECT DISTINCT * FROM baseline_scores),
b_pos AS (SELECT (count(*) - 1) * (1 - avg(flash)) AS p FROM bs),
b_ranked AS (SELECT fit, row_number() OVER (ORDER BY fit) - 1 AS rk FROM bs),
bthr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS b FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN fit END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN fit END) AS hi, any_value(p) AS p
    FROM b_ranked, b_pos)), cells AS (SELECT longitude, latitude, CASE
    WHEN altitude >= 1200 THEN 'HA' WHEN altitude < 500 THEN 'FL'
    WHEN (longitude < 12 AND latitude >= 47) OR (longitude >= 12 AND latitude >= 47.5) THEN 'NMR'
    ELSE 'SMR' END AS subdomain FROM grid_cells),
net AS (SELECT longitude, latitude, hour, avg(target) AS observations, avg(CASE WHEN output > t THEN 1.0 ELSE 0.0 END) AS model
        FROM ns, thr WHERE split = 'test' GROUP BY ALL),
ref AS (SELECT longitude, latitude, hour, avg(CASE WHEN fit > b THEN 1.0 ELSE 0.0 END) AS model_ref FROM bs, bthr GROUP BY ALL)
SELECT hour, subdomain, avg(observations) AS observations, avg(model) AS model, avg(model_ref) AS model_ref
FROM net JOIN ref USING (longitude, latitude, hour) JOIN cells USING (longitude, latitude)
GROUP BY hour, subdomain
