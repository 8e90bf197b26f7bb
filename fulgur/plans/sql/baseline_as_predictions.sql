-- Baseline scores with the test year added, next to the network's test scores.
WITH ns AS (SELECT DISTINCT * FROM network_scores WHERE split = 'test'),
y AS (SELECT max(year) AS year FROM ns),
bs AS (SELECT DISTINCT * FROM baseline_scores)
SELECT bs.longitude, bs.latitude, y.year, bs.month, bs.day, bs.hour, bs.flash AS target,
       bs.fit AS output_baseline, ns.output AS output_network, (bs.fit > 0.5) = (ns.output > 0.5) AS agree
FROM bs CROSS JOIN y JOIN ns ON ns.longitude = bs.longitude AND ns.latitude = bs.latitude AND ns.year = y.year
  AND ns.month = bs.month AND ns.day = bs.day AND ns.hour = bs.hour
