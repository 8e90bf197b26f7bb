-- Calendar parts, epoch day of year and split day numbers per distinct hour of flashes.
WITH ts AS (SELECT DISTINCT ts FROM flashes),
d AS (SELECT ts, date_diff('day', DATE '2010-01-01', ts::DATE) AS days FROM ts)
SELECT ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day, hour(ts)::INTEGER AS hour,
       (days % 365.2425)::FLOAT AS dayofyear, trunc(days - 0.25)::INTEGER AS daysim,
       date_diff('day', DATE '2010-01-01', (ts - INTERVAL 6 HOUR)::DATE)::INTEGER AS daysim_shifted
FROM d
