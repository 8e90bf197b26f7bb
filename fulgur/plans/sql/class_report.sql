-- Per-class precision, recall, F1 and support with macro and weighted means (both classes needed).
WITH ns AS (SELECT DISTINCT * FROM network_scores),
val AS (SELECT output, target FROM ns WHERE split = 'val'),
val_pos AS (SELECT (count(*) - 1) * (1 - avg(target)) AS p FROM val),
val_ranked AS (SELECT output, row_number() OVER (ORDER BY output) - 1 AS rk FROM val),
thr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS t FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN output END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN output END) AS hi, any_value(p) AS p
    FROM val_ranked, val_pos)),
k AS (SELECT count(*) FILTER (WHERE output > t AND target > 0.5) AS tp,
             count(*) FILTER (WHERE output > t AND target <= 0.5) AS fp,
             count(*) FILTER (WHERE output <= t AND target > 0.5) AS fn,
             count(*) FILTER (WHERE output <= t AND target <= 0.5) AS tn
      FROM ns, thr WHERE split = 'test'),
ok AS (SELECT * FROM k WHERE tp + fn > 0 AND tn + fp > 0 AND tp + fp > 0 AND tn + fn > 0),
per AS (
  SELECT '0' AS label, coalesce(tn / nullif(tn + fn, 0), 0.0) AS precision, coalesce(tn / nullif(tn + fp, 0), 0.0) AS recall,
         coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0.0) AS f1, tn + fp AS support FROM ok
  UNION ALL
  SELECT '1', coalesce(tp / nullif(tp + fp, 0), 0.0), coalesce(tp / nullif(tp + fn, 0), 0.0),
         coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0), tp + fn FROM ok)
SELECT * FROM per
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per HAVING count(*) > 0
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM per HAVING count(*) > 0
