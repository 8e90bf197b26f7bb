-- Fractions skill score: every cell-hour with all cells around it, by a join within the hour.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
val AS (SELECT output, target FROM ns WHERE split = 'val'),
val_pos AS (SELECT (count(*) - 1) * (1 - avg(target)) AS p FROM val),
val_ranked AS (SELECT output, row_number() OVER (ORDER BY output) - 1 AS rk FROM val),
thr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS t FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN output END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN output END) AS hi, any_value(p) AS p
    FROM val_ranked, val_pos)),
bs AS (SELECT DISTINCT * FROM baseline_scores),
b_pos AS (SELECT (count(*) - 1) * (1 - avg(flash)) AS p FROM bs),
b_ranked AS (SELECT fit, row_number() OVER (ORDER BY fit) - 1 AS rk FROM bs),
bthr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS b FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN fit END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN fit END) AS hi, any_value(p) AS p
    FROM b_ranked, b_pos)),
r AS (SELECT 'network' AS model, longitude::DOUBLE AS x, latitude::DOUBLE AS y, year, month, day, hour,
             (output > t)::INT AS f, (target > 0.5)::INT AS o FROM ns, thr WHERE split = 'test'
      UNION ALL
      SELECT 'baseline', longitude::DOUBLE, latitude::DOUBLE, 0, month, day, hour, (fit > b)::INT, (flash > 0.5)::INT FROM bs, bthr),
m AS (SELECT a.model, width, a.x, a.y, a.year, a.month, a.day, a.hour, avg(c.f) AS f, avg(c.o) AS o
      FROM r a CROSS JOIN (SELECT unnest([1, 3, 5, 9]) AS width) s
      JOIN r c ON a.model = c.model AND a.year = c.year AND a.month = c.month AND a.day = c.day AND a.hour = c.hour
              AND abs(a.x - c.x) <= 0.125 * (width - 1) + 0.01 AND abs(a.y - c.y) <= 0.125 * (width - 1) + 0.01
      GROUP BY ALL)
SELECT model, width, count(*) AS "rows", 1 - sum((f - o) * (f - o)) / nullif(sum(f * f) + sum(o * o), 0) AS fss FROM m GROUP BY ALL
