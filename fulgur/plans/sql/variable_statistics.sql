-- Min, max, mean and population std per level variable (pooled over levels) and setting axis.
WITH ml AS (SELECT DISTINCT ts, longitude, latitude, level, ciwc, clwc, crwc, cswc, q, t, u, v,
                   CASE WHEN isnan(w) THEN NULL ELSE w END AS w FROM model_levels),
l AS (UNPIVOT (SELECT ciwc, clwc, crwc, cswc, q, t, u, v, w FROM ml) ON ciwc, clwc, crwc, cswc, q, t, u, v, w
      INTO NAME data_var VALUE x),
cells AS (SELECT DISTINCT longitude, latitude FROM model_levels),
hours AS (SELECT DISTINCT ts FROM flashes)
SELECT data_var, min(x::DOUBLE) AS min, max(x::DOUBLE) AS max, avg(x::DOUBLE) AS mean, stddev_pop(x::DOUBLE) AS std FROM l GROUP BY data_var
UNION ALL SELECT 'longitude', min(longitude), max(longitude), avg(longitude::DOUBLE), stddev_pop(longitude::DOUBLE) FROM cells
UNION ALL SELECT 'latitude', min(latitude), max(latitude), avg(latitude::DOUBLE), stddev_pop(latitude::DOUBLE) FROM cells
UNION ALL SELECT 'hour', min(hour(ts)), max(hour(ts)), avg(hour(ts)::DOUBLE), stddev_pop(hour(ts)::DOUBLE) FROM hours
UNION ALL SELECT 'dayofyear', min(d), max(d), avg(d), stddev_pop(d) FROM
  (SELECT ((date_diff('day', DATE '2010-01-01', ts::DATE) % 365.2425)::FLOAT)::DOUBLE AS d FROM hours)
UNION ALL SELECT 'topography', min(altitude), max(altitude), avg(altitude), stddev_pop(altitude) FROM grid_cells
