-- Negatives over positives per target mode and output.
WITH lab AS (
  SELECT ts, longitude, latitude, flash,
    CASE WHEN count(flash) OVER w >= 2 THEN sum(flash) OVER w END::INTEGER AS flash_windowed_sum,
    CASE WHEN count(flash) OVER w >= 2 THEN max(flash) OVER w END::INTEGER AS flash_windowed_max
  FROM (SELECT ts, longitude, latitude, CASE WHEN isnan(flash) THEN NULL ELSE flash END AS flash FROM flashes)
  WINDOW w AS (PARTITION BY longitude, latitude, year(ts), month(ts) ORDER BY ts ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))
SELECT 1 AS mode, 1 AS output, count(*) FILTER (WHERE flash < 1)::DOUBLE / nullif(count(*) FILTER (WHERE flash >= 1), 0) AS weight FROM lab
UNION ALL SELECT 2, 1, count(*) FILTER (WHERE flash_windowed_sum < 1)::DOUBLE / nullif(count(*) FILTER (WHERE flash_windowed_sum >= 1), 0) FROM lab
UNION ALL SELECT 2, 2, count(*) FILTER (WHERE flash_windowed_sum < 2)::DOUBLE / nullif(count(*) FILTER (WHERE flash_windowed_sum >= 2), 0) FROM lab
UNION ALL SELECT 2, 3, count(*) FILTER (WHERE flash_windowed_sum < 3)::DOUBLE / nullif(count(*) FILTER (WHERE flash_windowed_sum >= 3), 0) FROM lab
UNION ALL SELECT 3, 1, count(*) FILTER (WHERE flash_windowed_max < 1)::DOUBLE / nullif(count(*) FILTER (WHERE flash_windowed_max >= 1), 0) FROM lab
