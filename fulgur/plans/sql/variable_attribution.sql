-- Attribution of each input variable, raw and divided by logit(t) - base.
WITH ns AS (SELECT DISTINCT * FROM network_scores),
val AS (SELECT output, target FROM ns WHERE split = 'val'),
val_pos AS (SELECT (count(*) - 1) * (1 - avg(target)) AS p FROM val),
val_ranked AS (SELECT output, row_number() OVER (ORDER BY output) - 1 AS rk FROM val),
thr AS (
  SELECT lo + (p - floor(p)) * (hi - lo) AS t FROM (
    SELECT max(CASE WHEN rk = floor(p) THEN output END) AS lo,
           max(CASE WHEN rk = ceil(p) THEN output END) AS hi, any_value(p) AS p
    FROM val_ranked, val_pos)),
e AS (SELECT longitude, latitude, year, month, day, hour, output > t AND flash > 0.5 AS is_hit, ln(t / (1 - t)) - shap_base_value AS d,
        unnest([
          {'variable': 'ciwc', 'attribution': list_sum(list_transform(ciwc_shapval, lambda e: CASE WHEN isnan(e) THEN 0.0 ELSE coalesce(e::DOUBLE, 0.0) END))},
          {'variable': 'clwc', 'attribution': list_sum(list_transform(clwc_shapval, lambda e: CASE WHEN isnan(e) THEN 0.0 ELSE coalesce(e::DOUBLE, 0.0) END))},
          {'variable': 'crwc', 'attribution': list_sum(list_transform(crwc_shapval, lambda e: CASE WHEN isnan(e) THEN 0.0 ELSE coalesce(e::DOUBLE, 0.0) END))},
          {'variable': 'cswc', 'attribution': list_sum(list_transform(cswc_shapval, lambda e: CASE WHEN isnan(e) THEN 0.0 ELSE coalesce(e::DOUBLE, 0.0) END))},
          {'variable': 'q', 'attribution': list_sum(list_transform(q_shapval, lambda e: CASE WHEN isnan(e) THEN 0.0 ELSE coalesce(e::DOUBLE, 0.0) END))},
          {'variable': 't', 'attribution': list_sum(list_transform(t_shapval, lambda e: CASE WHEN isnan(e) THEN 0.0 ELSE coalesce(e::DOUBLE, 0.0) END))},
          {'variable': 'u', 'attribution': list_sum(list_transform(u_shapval, lambda e: CASE WHEN isnan(e) THEN 0.0 ELSE coalesce(e::DOUBLE, 0.0) END))},
          {'variable': 'v', 'attribution': list_sum(list_transform(v_shapval, lambda e: CASE WHEN isnan(e) THEN 0.0 ELSE coalesce(e::DOUBLE, 0.0) END))},
          {'variable': 'w', 'attribution': list_sum(list_transform(w_shapval, lambda e: CASE WHEN isnan(e) THEN 0.0 ELSE coalesce(e::DOUBLE, 0.0) END))},
          {'variable': 'longitude', 'attribution': longitude_shapval::DOUBLE},
          {'variable': 'latitude', 'attribution': latitude_shapval::DOUBLE},
          {'variable': 'hour', 'attribution': hour_shapval::DOUBLE},
          {'variable': 'dayofyear', 'attribution': dayofyear_shapval::DOUBLE},
          {'variable': 'topography', 'attribution': topography_shapval::DOUBLE}
        ]) AS s
      FROM attributions, thr)
SELECT longitude, latitude, year, month, day, hour, s.variable AS variable, s.attribution AS attribution,
  s.attribution / nullif(d, 0) AS relative FROM e
