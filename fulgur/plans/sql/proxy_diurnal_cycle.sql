-- Released-CAPE rule per hour and region over the last year, averaged over rows.
WITH cells AS (SELECT longitude, latitude, CASE
    WHEN altitude >= 1200 THEN 'HA' WHEN altitude < 500 THEN 'FL'
    WHEN (longitude < 12 AND latitude >= 47) OR (longitude >= 12 AND latitude >= 47.5) THEN 'NMR'
    ELSE 'SMR' END AS subdomain FROM grid_cells),
sf AS (SELECT DISTINCT ts, longitude, latitude, cape, cp FROM surface_fields
       WHERE year(ts) = (SELECT max(year(ts)) FROM surface_fields))
SELECT hour(ts) AS hour, subdomain, avg(CASE WHEN cp > 0 AND cape > 150 THEN 1.0 ELSE 0.0 END) AS cape_released
FROM sf LEFT JOIN cells USING (longitude, latitude)
GROUP BY ALL
