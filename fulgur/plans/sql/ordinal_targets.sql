-- Windowed count as three cumulative bits; decoding gives the count back (capped at 3).
WITH lab AS (
  SELECT ts, longitude, latitude, flash,
    CASE WHEN count(flash) OVER w >= 2 THEN sum(flash) OVER w END::INTEGER AS flash_windowed_sum,
    CASE WHEN count(flash) OVER w >= 2 THEN max(flash) OVER w END::INTEGER AS flash_windowed_max
  FROM (SELECT ts, longitude, latitude, CASE WHEN isnan(flash) THEN NULL ELSE flash END AS flash FROM flashes)
  WINDOW w AS (PARTITION BY longitude, latitude, year(ts), month(ts) ORDER BY ts ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))
SELECT ts, longitude, latitude, flash_windowed_sum,
  [(flash_windowed_sum >= 1)::FLOAT, (flash_windowed_sum >= 2)::FLOAT, (flash_windowed_sum >= 3)::FLOAT] AS target_bits,
  least(greatest(flash_windowed_sum, 0), 3)::INTEGER AS decoded
FROM lab WHERE flash_windowed_sum IS NOT NULL
