-- Baseline skill at its own calibration threshold (flash as target, fit as output).
WITH bs AS (SELECT DISTINCT * FROM baseline_scores),
b_pos AS (SELECT (count(*) - 1) * (1 - avg(flash)) AS p FROM bs),
b_ranked AS (SELECT fit, row_number() OVER (ORDER BY fit) - 1 AS rk FROM bs),
bthr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS b FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN fit END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN fit END) AS hi, any_value(p) AS p
    FROM b_ranked, b_pos)),
k AS (SELECT any_value(b) AS threshold,
        count(*) FILTER (WHERE fit > b AND flash > 0.5) AS tp,
        count(*) FILTER (WHERE fit > b AND flash <= 0.5) AS fp,
        count(*) FILTER (WHERE fit <= b AND flash > 0.5) AS fn,
        count(*) FILTER (WHERE fit <= b AND flash <= 0.5) AS tn
      FROM bs, bthr),
d AS (SELECT fit AS score, count(*) FILTER (WHERE flash > 0.5) AS tpo, count(*) FILTER (WHERE flash <= 0.5) AS fpo
      FROM bs GROUP BY fit),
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
