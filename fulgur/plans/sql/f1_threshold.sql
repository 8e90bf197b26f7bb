-- Per split, the distinct score with the highest F1 (lowest on ties); threshold 1 without positives.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
d AS (SELECT split, output AS score, count(*) FILTER (WHERE target > 0.5) AS tpo,
             count(*) FILTER (WHERE target <= 0.5) AS fpo FROM ns GROUP BY split, output),
c AS (SELECT split, score,
        sum(tpo) OVER (PARTITION BY split ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
        sum(fpo) OVER (PARTITION BY split ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
        sum(tpo) OVER (PARTITION BY split) AS pos
      FROM d),
g AS (SELECT split, score, pos, 2 * tp / (tp + fp + pos) AS f1 FROM c),
best AS (SELECT split, pos, score, f1, row_number() OVER (PARTITION BY split ORDER BY f1 DESC, score ASC) AS r FROM g)
SELECT split, CASE WHEN pos = 0 THEN 1.0 ELSE score END AS threshold, CASE WHEN pos = 0 THEN 0.0 ELSE f1 END AS f1
FROM best WHERE r = 1
