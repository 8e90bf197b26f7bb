-- Test rows classified at the validation calibration threshold (scores above it are positive).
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
cls AS (
  SELECT test.*, CASE
    WHEN output > t AND target > 0.5 AND output >= (1 + t) / 2 THEN 'TP_VC'
    WHEN output > t AND target > 0.5 THEN 'TP_LC'
    WHEN output <= t AND target > 0.5 THEN 'FN'
    WHEN output > t AND target <= 0.5 THEN 'FP'
    WHEN output <= t AND target <= 0.5 THEN 'TN'
    ELSE 'ERROR' END AS outcome
  FROM test, thr)
SELECT longitude, latitude, year, month, day, hour, output, target, outcome,
       CASE outcome WHEN 'TP_LC' THEN 0 WHEN 'TP_VC' THEN 1 WHEN 'FN' THEN 2 WHEN 'FP' THEN 3 WHEN 'TN' THEN 4 ELSE -1 END AS outcome_code
FROM cls
