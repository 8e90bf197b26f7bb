-- Counts of scores in 50 equal-width bins per split and observed class.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
b AS (SELECT split, target, least(floor(output * 50)::INTEGER, 49) AS bin FROM ns)
SELECT split, target, bin, bin * (1.0 / 50) AS lower, count(*) AS count FROM b GROUP BY ALL
