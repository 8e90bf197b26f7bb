-- Precision-recall points at every distinct score per split (scores at or above it positive).
WITH ns AS (SELECT DISTINCT * FROM network_scores),
d AS (SELECT split, output AS score, count(*) FILTER (WHERE target > 0.5) AS tpo,
             count(*) FILTER (WHERE target <= 0.5) AS fpo FROM ns GROUP BY split, output),
c AS (SELECT split, score,
        sum(tpo) OVER (PARTITION BY split ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
        sum(fpo) OVER (PARTITION BY split ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
        sum(tpo) OVER (PARTITION BY split) AS pos
      FROM d)
SELECT split, score, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN pos > 0 THEN tp / pos END AS recall
FROM c
