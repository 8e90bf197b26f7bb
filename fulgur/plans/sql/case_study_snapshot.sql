-- All cells at 15:00 of the first test date, classified with scores at or above the threshold.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
val AS (SELECT output, target FROM ns WHERE split = 'val'),
val_pos AS (SELECT (count(*) - 1) * (1 - avg(target)) AS p FROM val),
val_ranked AS (SELECT output, row_number() OVER (ORDER BY output) - 1 AS rk FROM val),
thr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS t FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN output END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN output END) AS hi, any_value(p) AS p
    FROM val_ranked, val_pos)),
test AS (SELECT * FROM ns WHERE split = 'test'),
d AS (SELECT DISTINCT year, month, day FROM test ORDER BY year, month, day LIMIT 1 OFFSET 0)
SELECT make_timestamp(test.year, test.month, test.day, test.hour, 0, 0) AS ts, longitude, latitude, output, target,
  CASE WHEN output >= t AND target > 0.5 AND output >= (1 + t) / 2 THEN 'TP_VC'
       WHEN output >= t AND target > 0.5 THEN 'TP_LC'
       WHEN output < t AND target > 0.5 THEN 'FN'
       WHEN output >= t AND target <= 0.5 THEN 'FP'
       WHEN output < t AND target <= 0.5 THEN 'TN' ELSE 'ERROR' END AS outcome
FROM test JOIN d USING (year, month, day), thr WHERE test.hour = 15
