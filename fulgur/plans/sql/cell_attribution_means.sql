-- Per cell: row count, mean base value and mean relative group attributions.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
val AS (SELECT output, target FROM ns WHERE split = 'val'),
val_pos AS (SELECT (count(*) - 1) * (1 - avg(target)) AS p FROM val),
val_ranked AS (SELECT output, row_number() OVER (ORDER BY output) - 1 AS rk FROM val),
thr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS t FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN output END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN output END) AS hi, any_value(p) AS p
    FROM val_ranked, val_pos)),
g AS (SELECT a.*, ln(t / (1 - t)) - shap_base_value AS d, t,
        list_sum(list_transform(ciwc_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(clwc_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(crwc_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(cswc_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) AS s_cloud,
        list_sum(list_transform(q_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(t_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) AS s_mass,
        list_sum(list_transform(u_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(v_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(w_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) AS s_wind,
        coalesce(hour_shapval::DOUBLE, 0) + coalesce(dayofyear_shapval::DOUBLE, 0) AS s_time,
        list_sum(list_transform(ciwc_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(clwc_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(crwc_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(cswc_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(q_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(t_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(u_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(v_shapval, lambda e: coalesce(e::DOUBLE, 0.0))) + list_sum(list_transform(w_shapval, lambda e: coalesce(e::DOUBLE, 0.0)))
          + coalesce(longitude_shapval::DOUBLE, 0) + coalesce(latitude_shapval::DOUBLE, 0) + coalesce(hour_shapval::DOUBLE, 0) + coalesce(dayofyear_shapval::DOUBLE, 0) + coalesce(topography_shapval::DOUBLE, 0) AS s_total
      FROM attributions a, thr),
r AS (SELECT *, s_cloud / nullif(d, 0) AS cloud, s_mass / nullif(d, 0) AS mass, s_wind / nullif(d, 0) AS wind,
             s_time / nullif(d, 0) AS time, s_total / nullif(d, 0) AS total,
             CASE WHEN output > t AND flash > 0.5 AND output >= (1 + t) / 2 THEN 'TP_VC'
                  WHEN output > t AND flash > 0.5 THEN 'TP_LC' WHEN output <= t AND flash > 0.5 THEN 'FN'
                  WHEN output > t AND flash <= 0.5 THEN 'FP' WHEN output <= t AND flash <= 0.5 THEN 'TN' ELSE 'ERROR' END AS outcome
      FROM g),
f AS (SELECT *, coalesce(cloud > 0.5, false) AS f_cloud, coalesce(mass > 0.5, false) AS f_mass, coalesce(wind > 0.5, false) AS f_wind,
             outcome IN ('TP_LC', 'TP_VC') AS is_hit FROM r),
flags AS (SELECT *, f_cloud AND coalesce(mass > wind, false) AS f_cloud_mass, f_cloud AND coalesce(mass <= wind, false) AS f_cloud_wind,
                 NOT (f_cloud OR f_mass OR f_wind) AS f_none FROM f)
SELECT longitude, latitude, count(*) AS rows, avg(shap_base_value) AS base_value,
       avg(cloud) AS cloud, avg(mass) AS mass, avg(wind) AS wind, avg(time) AS time
FROM r GROUP BY longitude, latitude
