-- One value per pixel, taken from the lowest tile id with a valid value.
WITH m AS (SELECT ix, iy, arg_min(tile_id, tile_id) AS tile_id, arg_min(longitude, tile_id) AS longitude,
              arg_min(latitude, tile_id) AS latitude, arg_min(elevation, tile_id) AS elevation
       FROM elevation_pixels WHERE elevation IS NOT NULL AND NOT isnan(elevation) GROUP BY ix, iy)
SELECT * FROM m
