-- Table-wide 16-bit quantisation of heights and pressures with their restore parameters.
WITH ml AS (SELECT DISTINCT ts, longitude, latitude, level, t, q FROM model_levels),
sp AS (SELECT ts, longitude, latitude, exp(lnsp) AS sp FROM surface_pressure WHERE lnsp IS NOT NULL AND NOT isnan(lnsp)),
z AS (SELECT longitude, latitude, z::DOUBLE AS z FROM surface_geopotential
      WHERE ts = (SELECT max(ts) FROM (SELECT DISTINCT ts FROM surface_geopotential ORDER BY ts LIMIT 2))),
r AS (SELECT ml.*, sp, z, lo.a AS a_lo, lo.b AS b_lo, hi.a AS a_hi, hi.b AS b_hi
      FROM ml JOIN sp USING (ts, longitude, latitude) JOIN z USING (longitude, latitude)
      LEFT JOIN hybrid_levels lo ON lo.n = ml.level - 1 LEFT JOIN hybrid_levels hi ON hi.n = ml.level),
p AS (SELECT *, a_lo + b_lo * sp AS p_lo, CASE WHEN level = 137 THEN sp ELSE a_hi + b_hi * sp END AS p_hi,
             t::DOUBLE * (1 + (461.51 / 287.04 - 1) * q::DOUBLE) AS tv FROM r),
dd AS (SELECT *, ln(p_hi / nullif(p_lo, 0)) AS d FROM p),
tm AS (SELECT *, (p_lo + p_hi) / 2 AS pres,
              CASE WHEN p_lo <= 0 THEN ln(2) ELSE 1 - d * p_lo / (p_hi - p_lo) END * 287.04 * tv AS half,
              287.04 * tv * d AS term FROM dd),
wv AS (SELECT *, coalesce(sum(term) OVER win, 0) AS below,
              coalesce(sum(CASE WHEN term IS NULL OR half IS NULL THEN 1 ELSE 0 END) OVER win, 0) AS miss_below
       FROM tm WINDOW win AS (PARTITION BY ts, longitude, latitude ORDER BY level DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
vc AS (SELECT ts, longitude, latitude, level, pres,
              CASE WHEN miss_below = 0 AND term IS NOT NULL AND half IS NOT NULL THEN (z + below + half) / 9.80665 END AS geoh
       FROM wv),
m AS (SELECT min(geoh) AS g0, max(geoh) AS g1, min(pres) AS p0, max(pres) AS p1 FROM vc),
s AS (SELECT CASE WHEN g1 = g0 THEN 1.0 ELSE (g1 - g0) / 65535 END AS gs, CASE WHEN p1 = p0 THEN 1.0 ELSE (p1 - p0) / 65535 END AS ps,
             g0, p0, g1, p1 FROM m),
o AS (SELECT gs, ps, CASE WHEN g1 = g0 THEN g0 ELSE g0 + 32768 * gs END AS go, CASE WHEN p1 = p0 THEN p0 ELSE p0 + 32768 * ps END AS po FROM s)
SELECT ts, longitude, latitude, level, round_even((geoh - go) / gs, 0)::SMALLINT AS geoh_q, round_even((pres - po) / ps, 0)::SMALLINT AS pres_q,
       gs AS geoh_scale, go AS geoh_offset, ps AS pres_scale, po AS pres_offset
FROM vc, o
