-- Frequency of each value (null included) of flash and its windowed sum and maximum.
WITH lab AS (
  SELECT ts, longitude, latitude, flash,
    CASE WHEN count(flash) OVER w >= 2 THEN sum(flash) OVER w END::INTEGER AS flash_windowed_sum,
    CASE WHEN count(flash) OVER w >= 2 THEN max(flash) OVER w END::INTEGER AS flash_windowed_max
  FROM (SELECT ts, longitude, latitude, CASE WHEN isnan(flash) THEN NULL ELSE flash END AS flash FROM flashes)
  WINDOW w AS (PARTITION BY longitude, latitude, year(ts), month(ts) ORDER BY ts ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)),
v AS (SELECT flash::INTEGER AS flash, flash_windowed_sum, flash_windowed_max FROM lab)
SELECT 'flash' AS label, flash AS value, count(*) AS count FROM v GROUP BY flash
UNION ALL SELECT 'flash_windowed_sum', flash_windowed_sum, count(*) FROM v GROUP BY flash_windowed_sum
UNION ALL SELECT 'flash_windowed_max', flash_windowed_max, count(*) FROM v GROUP BY flash_windowed_max
