-- Test skill at the validation calibration threshold, with both curve areas.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
val AS (SELECT output, target FROM ns WHERE split = 'val'),
val_pos AS (SELECT (count(*) - 1) * (1 - avg(target)) AS p FROM val),
val_ranked AS (SELECT output, row_number() OVER (ORDER BY output) - 1 AS rk FROM val),
thr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS t FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN output END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN output END) AS hi, any_value(p) AS p
    FROM val_ranked, val_pos)),
test AS (SELECT output, target FROM ns WHERE split = 'test'),
k AS (SELECT any_value(t) AS threshold,
        count(*) FILTER (WHERE output > t AND target > 0.5) AS tp,
        count(*) FILTER (WHERE output > t AND target <= 0.5) AS fp,
        count(*) FILTER (WHERE output <= t AND target > 0.5) AS fn,
        count(*) FILTER (WHERE output <= t AND target <= 0.5) AS tn
      FROM test, thr),
d AS (SELECT output AS score, count(*) FILTER (WHERE target > 0.5) AS tpo, count(*) FILTER (WHERE target <= 0.5) AS fpo
      FROM test GROUP BY output),
c AS (SELECT *, sum(tpo) OVER w AS tp, sum(fpo) OVER w AS fp, sum(tpo) OVER () AS pos, sum(fpo) OVER () AS neg
      FROM d WINDOW w AS (ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
a AS (SELECT
  CASE WHEN any_value(pos) = 0 OR any_value(neg) = 0 THEN NULL
       ELSE sum(fpo * (tp + tp - tpo) / 2.0) / (any_value(pos)::DOUBLE * any_value(neg)) END AS roc_auc,
  CASE WHEN any_value(pos) = 0 OR any_value(neg) = 0 THEN NULL
       ELSE sum(tpo * (tp / (tp + fp) + CASE WHEN tp - tpo + fp - fpo = 0 THEN 1.0 ELSE (tp - tpo) / (tp - tpo + fp - fpo) END) / 2.0)
            / any_value(pos) END AS prc_auc FROM c)
SELECT threshold, tp, fp, fn, tn,
  (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy,
  fp / nullif(fp + tp, 0) AS false_alarm_rate,
  tn / nullif(tn + fp, 0) AS true_negative_rate,
  tp / nullif(tp + fn, 0) AS true_positive_rate,
  tp / nullif(tp + fn + fp, 0) AS critical_success_index,
  coalesce((tp::DOUBLE * tn - fp::DOUBLE * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0.0) AS mcc,
  roc_auc, prc_auc
FROM k, a
