-- Class-weighted cross-entropy per split with weight = negatives / positives.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
w AS (SELECT split, count(*) FILTER (WHERE target < 1)::DOUBLE / nullif(count(*) FILTER (WHERE target >= 1), 0) AS pos_weight
      FROM ns GROUP BY split),
z AS (SELECT split, target AS y, ln(p / (1 - p)) AS z
      FROM (SELECT split, target, least(greatest(output, 1e-7), 1 - 1e-7) AS p FROM ns)),
l AS (SELECT split, y, greatest(-z, 0) + ln(1 + exp(-abs(z))) AS sp_neg, greatest(z, 0) + ln(1 + exp(-abs(z))) AS sp_pos FROM z)
SELECT split, any_value(pos_weight) AS pos_weight, count(*) AS rows,
       avg(CASE WHEN y = 0 THEN 0 ELSE pos_weight * y * sp_neg END + (1 - y) * sp_pos) AS loss
FROM l JOIN w USING (split) GROUP BY split
