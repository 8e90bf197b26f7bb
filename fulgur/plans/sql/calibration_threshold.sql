-- Per split: the linearly interpolated quantile of output at 1 - mean(target).
WITH ns AS (SELECT DISTINCT * FROM network_scores),
pos AS (SELECT split, avg(target) AS positive_rate, (count(*) - 1) * (1 - avg(target)) AS p FROM ns GROUP BY split),
ranked AS (SELECT split, output, row_number() OVER (PARTITION BY split ORDER BY output) - 1 AS rk FROM ns)
SELECT pos.split, any_value(positive_rate) AS positive_rate,
       max(CASE WHEN rk = floor(p) THEN output END)
         + (any_value(p) - floor(any_value(p)))
         * (max(CASE WHEN rk = ceil(p) THEN output END) - max(CASE WHEN rk = floor(p) THEN output END)) AS threshold
FROM pos JOIN ranked USING (split)
GROUP BY pos.split
