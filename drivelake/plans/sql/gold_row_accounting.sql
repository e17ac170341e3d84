WITH k AS (SELECT sample_token FROM sample_data WHERE is_key_frame),
ks AS (SELECT s.scene_token FROM k JOIN scene_sample s ON s.token = k.sample_token),
kc AS (SELECT c.log_token FROM ks JOIN scene c ON c.token = ks.scene_token),
a AS (SELECT instance_token, visibility_token FROM s_sample_annotation),
ai AS (SELECT a.visibility_token, i.category_token FROM a
       JOIN object_instance i ON i.token = a.instance_token),
ac AS (SELECT ai.visibility_token FROM ai JOIN category c ON c.token = ai.category_token),
steps AS (
  SELECT 'samples' AS target, 1 AS step, 'key_frame' AS name,
         (SELECT count(*) FROM sample_data) AS rows_in,
         (SELECT count(*) FROM sample_data WHERE is_key_frame IS NOT TRUE) AS dropped,
         (SELECT count(*) FROM k) AS rows_out
  UNION ALL SELECT 'samples', 2, 'scene_sample', (SELECT count(*) FROM k),
         (SELECT count(*) FROM k WHERE NOT EXISTS (FROM scene_sample WHERE token = sample_token)),
         (SELECT count(*) FROM ks)
  UNION ALL SELECT 'samples', 3, 'scene', (SELECT count(*) FROM ks),
         (SELECT count(*) FROM ks WHERE NOT EXISTS (FROM scene WHERE token = ks.scene_token)),
         (SELECT count(*) FROM kc)
  UNION ALL SELECT 'samples', 4, 'drive_log', (SELECT count(*) FROM kc),
         (SELECT count(*) FROM kc WHERE NOT EXISTS (FROM drive_log WHERE token = log_token)),
         (SELECT count(*) FROM g_samples)
  UNION ALL SELECT 'objects', 1, 'object_instance', (SELECT count(*) FROM a),
         (SELECT count(*) FROM a WHERE NOT EXISTS (
            FROM object_instance WHERE token = instance_token)),
         (SELECT count(*) FROM ai)
  UNION ALL SELECT 'objects', 2, 'category', (SELECT count(*) FROM ai),
         (SELECT count(*) FROM ai WHERE NOT EXISTS (FROM category WHERE token = category_token)),
         (SELECT count(*) FROM ac)
  UNION ALL SELECT 'objects', 3, 'visibility', (SELECT count(*) FROM ac),
         (SELECT count(*) FROM ac WHERE NOT EXISTS (FROM s_visibility WHERE uid = visibility_token)),
         (SELECT count(*) FROM g_objects)
  UNION ALL SELECT 'detections', 1, 'place', (SELECT count(*) FROM g_objects),
         (SELECT count(*) FROM g_objects o WHERE NOT EXISTS (
            FROM g_sample_times t WHERE t.sample_token = o.sample_token)),
         (SELECT count(*) FROM g_detections))
SELECT target, step, name, rows_in, dropped, rows_out - rows_in + dropped AS multiplied, rows_out
FROM steps
