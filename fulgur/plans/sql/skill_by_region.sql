-- Test skill of network and baseline per region at their calibration thresholds.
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
r AS (SELECT 'network' AS model, subdomain, output AS s, target AS y, t AS thr FROM ns JOIN cells USING (longitude, latitude), thr WHERE split = 'test'
      UNION ALL
      SELECT 'baseline', subdomain, fit, flash, b FROM bs JOIN cells USING (longitude, latitude), bthr),
k AS (SELECT model, subdomain,
        count(*) FILTER (WHERE s > thr AND y > 0.5) AS tp, count(*) FILTER (WHERE s > thr AND y <= 0.5) AS fp,
        count(*) FILTER (WHERE s <= thr AND y > 0.5) AS fn, count(*) FILTER (WHERE s <= thr AND y <= 0.5) AS tn
      FROM r GROUP BY ALL)
SELECT model, subdomain, tp, fp, fn, tn,
  tp / nullif(tp + fn + fp, 0) AS critical_success_index,
  fp / nullif(fp + tp, 0) AS false_alarm_rate,
  coalesce((tp::DOUBLE * tn - fp::DOUBLE * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0.0) AS mcc
FROM k
