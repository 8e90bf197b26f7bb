-- Every cell of the 0.25-degree grid over the bounding box of the known cells.
WITH b AS (SELECT min(longitude) AS lo0, max(longitude) AS lo1, min(latitude) AS la0, max(latitude) AS la1 FROM grid_cells),
g AS (SELECT unnest(range(0, (round((lo1 - lo0) / 0.25) + 1)::BIGINT)) AS i FROM b),
h AS (SELECT unnest(range(0, (round((la1 - la0) / 0.25) + 1)::BIGINT)) AS j FROM b),
k AS (SELECT DISTINCT round((longitude - lo0) / 0.25)::BIGINT AS i, round((latitude - la0) / 0.25)::BIGINT AS j FROM grid_cells, b)
SELECT (lo0 + g.i * 0.25)::FLOAT AS longitude, (la0 + h.j * 0.25)::FLOAT AS latitude, k.i IS NOT NULL AS known
FROM g CROSS JOIN h CROSS JOIN b LEFT JOIN k ON k.i = g.i AND k.j = h.j
