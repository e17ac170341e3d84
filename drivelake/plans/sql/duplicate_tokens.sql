SELECT 'drive_log' AS table_name, token, count(*) AS copies, CAST(count(DISTINCT split) AS INTEGER) AS splits, count(DISTINCT (logfile, vehicle, date_captured, location)) AS variants FROM drive_log WHERE token IS NOT NULL GROUP BY token HAVING count(*) >= 2
UNION ALL
SELECT 'scene' AS table_name, token, count(*) AS copies, CAST(count(DISTINCT split) AS INTEGER) AS splits, count(DISTINCT (log_token, nbr_samples, first_sample_token, last_sample_token, name, description)) AS variants FROM scene WHERE token IS NOT NULL GROUP BY token HAVING count(*) >= 2
UNION ALL
SELECT 'scene_sample' AS table_name, token, count(*) AS copies, CAST(count(DISTINCT split) AS INTEGER) AS splits, count(DISTINCT (timestamp, prev, next, scene_token)) AS variants FROM scene_sample WHERE token IS NOT NULL GROUP BY token HAVING count(*) >= 2
UNION ALL
SELECT 'sample_data' AS table_name, token, count(*) AS copies, CAST(count(DISTINCT split) AS INTEGER) AS splits, count(DISTINCT (sample_token, ego_pose_token, calibrated_sensor_token, timestamp, fileformat, is_key_frame, height, width, filename, prev, next)) AS variants FROM sample_data WHERE token IS NOT NULL GROUP BY token HAVING count(*) >= 2
UNION ALL
SELECT 'sample_annotation' AS table_name, token, count(*) AS copies, CAST(count(DISTINCT split) AS INTEGER) AS splits, count(DISTINCT (sample_token, instance_token, visibility_token, attribute_tokens, translation, size, rotation, prev, next, num_lidar_pts, num_radar_pts)) AS variants FROM sample_annotation WHERE token IS NOT NULL GROUP BY token HAVING count(*) >= 2
UNION ALL
SELECT 'object_instance' AS table_name, token, count(*) AS copies, CAST(count(DISTINCT split) AS INTEGER) AS splits, count(DISTINCT (category_token, nbr_annotations, first_annotation_token, last_annotation_token)) AS variants FROM object_instance WHERE token IS NOT NULL GROUP BY token HAVING count(*) >= 2
