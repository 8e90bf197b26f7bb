-- Months present in some gridded source but missing from another.
WITH m AS (
  SELECT DISTINCT 'model_levels' AS source, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month FROM model_levels
  UNION SELECT DISTINCT 'surface_fields', year(ts), month(ts) FROM surface_fields
  UNION SELECT DISTINCT 'surface_pressure', year(ts), month(ts) FROM surface_pressure
  UNION SELECT DISTINCT 'flashes', year(ts), month(ts) FROM flashes),
s AS (SELECT unnest(['model_levels', 'surface_fields', 'surface_pressure', 'flashes']) AS source),
allm AS (SELECT DISTINCT year, month FROM m)
SELECT s.source, allm.year, allm.month FROM s CROSS JOIN allm
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.source = s.source AND m.year = allm.year AND m.month = allm.month)
