SELECT * FROM (SELECT p.scene_token, count(DISTINCT d.sample_token) AS samples, count(*) AS detections, count(*) / count(DISTINCT d.sample_token) AS density, CAST(rank() OVER (ORDER BY count(*) / count(DISTINCT d.sample_token) DESC) AS INTEGER) AS rank FROM g_detections d JOIN (SELECT DISTINCT token, scene_token FROM scene_sample) p ON d.sample_token = p.token GROUP BY p.scene_token) WHERE rank <= 20
