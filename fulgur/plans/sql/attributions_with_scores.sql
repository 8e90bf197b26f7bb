-- Attributions joined one-to-one to the network's test scores.
WITH ns AS (SELECT DISTINCT * FROM network_scores WHERE split = 'test'),
a AS (SELECT DISTINCT longitude, latitude, year, month, day, hour, output, shap_base_value FROM attributions)
SELECT a.longitude, a.latitude, a.year, a.month, a.day, a.hour, a.output AS output_left, ns.output AS output_right,
       ns.target, a.shap_base_value
FROM a JOIN ns USING (longitude, latitude, year, month, day, hour)
