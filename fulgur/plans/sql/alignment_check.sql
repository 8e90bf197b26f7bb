-- Cell-hours of the common time range present in some sources and missing from others.
WITH b AS (SELECT greatest((SELECT min(ts) FROM model_levels), (SELECT min(ts) FROM surface_fields),
                           (SELECT min(ts) FROM surface_pressure), (SELECT min(ts) FROM flashes)) AS lo,
                  least((SELECT max(ts) FROM model_levels), (SELECT max(ts) FROM surface_fields),
                        (SELECT max(ts) FROM surface_pressure), (SELECT max(ts) FROM flashes)) AS hi),
ml AS (SELECT DISTINCT ts, longitude, latitude FROM model_levels, b WHERE ts BETWEEN lo AND hi),
sf AS (SELECT DISTINCT ts, longitude, latitude FROM surface_fields, b WHERE ts BETWEEN lo AND hi),
sp AS (SELECT DISTINCT ts, longitude, latitude FROM surface_pressure, b WHERE ts BETWEEN lo AND hi),
fl AS (SELECT DISTINCT ts, longitude, latitude FROM flashes, b WHERE ts BETWEEN lo AND hi),
k AS (SELECT * FROM ml UNION SELECT * FROM sf UNION SELECT * FROM sp UNION SELECT * FROM fl),
f AS (SELECT k.*,
        EXISTS (SELECT 1 FROM ml WHERE ml.ts = k.ts AND ml.longitude = k.longitude AND ml.latitude = k.latitude) AS in_model_levels,
        EXISTS (SELECT 1 FROM sf WHERE sf.ts = k.ts AND sf.longitude = k.longitude AND sf.latitude = k.latitude) AS in_surface_fields,
        EXISTS (SELECT 1 FROM sp WHERE sp.ts = k.ts AND sp.longitude = k.longitude AND sp.latitude = k.latitude) AS in_surface_pressure,
        EXISTS (SELECT 1 FROM fl WHERE fl.ts = k.ts AND fl.longitude = k.longitude AND fl.latitude = k.latitude) AS in_flashes
      FROM k)
SELECT * FROM f WHERE NOT (in_model_levels AND in_surface_fields AND in_surface_pressure AND in_flashes)
