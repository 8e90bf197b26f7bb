-- Per cell over the test year: counts with scores at or above the threshold positive, and scores.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
val AS (SELECT output, target FROM ns WHERE split = 'val'),
val_pos AS (SELECT (count(*) - 1) * (1 - avg(target)) AS p FROM val),
val_ranked AS (SELECT output, row_number() OVER (ORDER BY output) - 1 AS rk FROM val),
thr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS t FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN output END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN output END) AS hi, any_value(p) AS p
    FROM val_ranked, val_pos)),
c AS (SELECT longitude, latitude,
        count(*) FILTER (WHERE output >= t AND target > 0.5) AS tp,
        count(*) FILTER (WHERE output >= t AND target <= 0.5) AS fp,
        count(*) FILTER (WHERE output < t AND target > 0.5) AS fn,
        count(*) FILTER (WHERE output < t AND target <= 0.5) AS tn
      FROM ns, thr WHERE split = 'test' GROUP BY longitude, latitude)
SELECT longitude, latitude, tp, fp, fn, tn,
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
  coalesce((tp::DOUBLE * tn - fp::DOUBLE * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0.0) AS mcc
FROM c
