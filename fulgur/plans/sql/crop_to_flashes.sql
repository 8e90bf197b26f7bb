-- Surface rows (repeats kept) inside the time and cell range of the flash observations.
WITH b AS (SELECT min(ts) AS t0, max(ts) AS t1, min(longitude) AS x0, max(longitude) AS x1,
                  min(latitude) AS y0, max(latitude) AS y1 FROM flashes)
SELECT s.* FROM surface_fields s, b
WHERE s.ts BETWEEN t0 AND t1 AND s.longitude BETWEEN x0 AND x1 AND s.latitude BETWEEN y0 AND y1
