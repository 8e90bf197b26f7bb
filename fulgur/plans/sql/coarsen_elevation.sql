-- Block maximum over 20 x 20 pixel blocks of the mosaic; negative maxima become null.
WITH m AS (SELECT ix, iy, arg_min(tile_id, tile_id) AS tile_id, arg_min(longitude, tile_id) AS longitude,
              arg_min(latitude, tile_id) AS latitude, arg_min(elevation, tile_id) AS elevation
       FROM elevation_pixels WHERE elevation IS NOT NULL AND NOT isnan(elevation) GROUP BY ix, iy)
SELECT floor(ix / 20)::INTEGER AS bx, floor(iy / 20)::INTEGER AS by, avg(longitude) AS longitude, avg(latitude) AS latitude,
       CASE WHEN max(elevation::DOUBLE) >= 0 THEN max(elevation::DOUBLE) END AS elevation, count(*) AS pixels
FROM m GROUP BY 1, 2
