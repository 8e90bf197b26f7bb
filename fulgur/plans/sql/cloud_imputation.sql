-- Cloud flag, base and top set to 0 where there is no cloud.
SELECT DISTINCT ts, longitude, latitude,
  CASE WHEN cbh IS NULL THEN 'NO_CLOUD' ELSE 'CLOUD' END AS existing_cloud,
  CASE WHEN cbh IS NULL THEN 0.0 ELSE cbh END::FLOAT AS cbh,
  CASE WHEN cbh IS NULL THEN 0.0 ELSE cth END::FLOAT AS cth
FROM surface_fields
