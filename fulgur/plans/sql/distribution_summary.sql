-- Box-plot numbers of surface predictors per outcome class of the test year.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
val AS (SELECT output, target FROM ns WHERE split = 'val'),
val_pos AS (SELECT (count(*) - 1) * (1 - avg(target)) AS p FROM val),
val_ranked AS (SELECT output, row_number() OVER (ORDER BY output) - 1 AS rk FROM val),
thr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS t FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN output END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN output END) AS hi, any_value(p) AS p
    FROM val_ranked, val_pos)),
cls AS (SELECT make_timestamp(year, month, day, hour, 0, 0) AS ts, longitude, latitude, CASE
    WHEN output > t AND target > 0.5 AND output >= (1 + t) / 2 THEN 'TP_VC'
    WHEN output > t AND target > 0.5 THEN 'TP_LC' WHEN output <= t AND target > 0.5 THEN 'FN'
    WHEN output > t AND target <= 0.5 THEN 'FP' WHEN output <= t AND target <= 0.5 THEN 'TN' ELSE 'ERROR' END AS outcome
  FROM ns, thr WHERE split = 'test'),
sf AS (SELECT DISTINCT ts, longitude, latitude, cape, cp, t2m, mcc, wvc1020 FROM surface_fields),
j AS (SELECT outcome, cape, cp, t2m, mcc, wvc1020 FROM cls JOIN sf USING (ts, longitude, latitude)),
l AS (UNPIVOT j ON cape, cp, t2m, mcc, wvc1020 INTO NAME variable VALUE x),
lx AS (SELECT outcome, variable, x::DOUBLE AS x FROM l WHERE x IS NOT NULL AND NOT isnan(x)),
s AS (SELECT outcome, variable, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
      FROM lx GROUP BY ALL)
SELECT s.outcome, s.variable, n, mean, std, min, q1, median, q3, max,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s JOIN lx USING (outcome, variable)
GROUP BY s.outcome, s.variable, n, mean, std, min, q1, median, q3, max
