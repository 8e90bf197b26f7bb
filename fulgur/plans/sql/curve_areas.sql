-- Trapezoid ROC and precision-recall areas per split, overall and per region.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
cells AS (SELECT longitude, latitude, CASE
    WHEN altitude >= 1200 THEN 'HA' WHEN altitude < 500 THEN 'FL'
    WHEN (longitude < 12 AND latitude >= 47) OR (longitude >= 12 AND latitude >= 47.5) THEN 'NMR'
    ELSE 'SMR' END AS subdomain FROM grid_cells),
rows_ AS (SELECT split, 'ALL' AS subdomain, output, target FROM ns
          UNION ALL
          SELECT split, subdomain, output, target FROM ns JOIN cells USING (longitude, latitude)),
d AS (SELECT split, subdomain, output AS score, count(*) FILTER (WHERE target > 0.5) AS tpo,
             count(*) FILTER (WHERE target <= 0.5) AS fpo FROM rows_ GROUP BY ALL),
c AS (SELECT *, sum(tpo) OVER w AS tp, sum(fpo) OVER w AS fp,
             sum(tpo) OVER (PARTITION BY split, subdomain) AS pos, sum(fpo) OVER (PARTITION BY split, subdomain) AS neg
      FROM d WINDOW w AS (PARTITION BY split, subdomain ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
p AS (SELECT *, tp - tpo AS tpp, fp - fpo AS fpp FROM c)
SELECT split, subdomain,
  CASE WHEN any_value(pos) = 0 OR any_value(neg) = 0 THEN NULL
       ELSE sum(fpo * (tp + tpp) / 2.0) / (any_value(pos)::DOUBLE * any_value(neg)) END AS roc_auc,
  CASE WHEN any_value(pos) = 0 OR any_value(neg) = 0 THEN NULL
       ELSE sum(tpo * (tp / (tp + fp) + CASE WHEN tpp + fpp = 0 THEN 1.0 ELSE tpp / (tpp + fpp) END) / 2.0)
            / any_value(pos) END AS prc_auc
FROM p GROUP BY split, subdomain
