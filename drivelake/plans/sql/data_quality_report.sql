SELECT 'drive_log' AS table_name, (SELECT count(*) FROM drive_log) AS rows, (SELECT count(DISTINCT token) FROM drive_log) AS distinct_tokens, (SELECT count(*) FROM drive_log) - (SELECT count(*) FROM (SELECT DISTINCT token, logfile, vehicle, date_captured, location, split FROM drive_log)) AS exact_duplicate_rows, (SELECT count(*) FROM (SELECT token FROM drive_log WHERE token IS NOT NULL GROUP BY token HAVING bool_or(split = 'trainval') AND bool_or(split = 'test'))) AS cross_split_tokens, (SELECT count(*) FROM drive_log WHERE token IS NULL) AS null_tokens
UNION ALL
SELECT 'scene' AS table_name, (SELECT count(*) FROM scene) AS rows, (SELECT count(DISTINCT token) FROM scene) AS distinct_tokens, (SELECT count(*) FROM scene) - (SELECT count(*) FROM (SELECT DISTINCT token, log_token, nbr_samples, first_sample_token, last_sample_token, name, description, split FROM scene)) AS exact_duplicate_rows, (SELECT count(*) FROM (SELECT token FROM scene WHERE token IS NOT NULL GROUP BY token HAVING bool_or(split = 'trainval') AND bool_or(split = 'test'))) AS cross_split_tokens, (SELECT count(*) FROM scene WHERE token IS NULL) AS null_tokens
UNION ALL
SELECT 'scene_sample' AS table_name, (SELECT count(*) FROM scene_sample) AS rows, (SELECT count(DISTINCT token) FROM scene_sample) AS distinct_tokens, (SELECT count(*) FROM scene_sample) - (SELECT count(*) FROM (SELECT DISTINCT token, timestamp, prev, next, scene_token, split FROM scene_sample)) AS exact_duplicate_rows, (SELECT count(*) FROM (SELECT token FROM scene_sample WHERE token IS NOT NULL GROUP BY token HAVING bool_or(split = 'trainval') AND bool_or(split = 'test'))) AS cross_split_tokens, (SELECT count(*) FROM scene_sample WHERE token IS NULL) AS null_tokens
UNION ALL
SELECT 'sample_data' AS table_name, (SELECT count(*) FROM sample_data) AS rows, (SELECT count(DISTINCT token) FROM sample_data) AS distinct_tokens, (SELECT count(*) FROM sample_data) - (SELECT count(*) FROM (SELECT DISTINCT token, sample_token, ego_pose_token, calibrated_sensor_token, timestamp, fileformat, is_key_frame, height, width, filename, prev, next, split FROM sample_data)) AS exact_duplicate_rows, (SELECT count(*) FROM (SELECT token FROM sample_data WHERE token IS NOT NULL GROUP BY token HAVING bool_or(split = 'trainval') AND bool_or(split = 'test'))) AS cross_split_tokens, (SELECT count(*) FROM sample_data WHERE token IS NULL) AS null_tokens
UNION ALL
SELECT 'sample_annotation' AS table_name, (SELECT count(*) FROM sample_annotation) AS rows, (SELECT count(DISTINCT token) FROM sample_annotation) AS distinct_tokens, (SELECT count(*) FROM sample_annotation) - (SELECT count(*) FROM (SELECT DISTINCT token, sample_token, instance_token, visibility_token, attribute_tokens, translation, size, rotation, prev, next, num_lidar_pts, num_radar_pts, split FROM sample_annotation)) AS exact_duplicate_rows, (SELECT count(*) FROM (SELECT token FROM sample_annotation WHERE token IS NOT NULL GROUP BY token HAVING bool_or(split = 'trainval') AND bool_or(split = 'test'))) AS cross_split_tokens, (SELECT count(*) FROM sample_annotation WHERE token IS NULL) AS null_tokens
UNION ALL
SELECT 'object_instance' AS table_name, (SELECT count(*) FROM object_instance) AS rows, (SELECT count(DISTINCT token) FROM object_instance) AS distinct_tokens, (SELECT count(*) FROM object_instance) - (SELECT count(*) FROM (SELECT DISTINCT token, category_token, nbr_annotations, first_annotation_token, last_annotation_token, split FROM object_instance)) AS exact_duplicate_rows, (SELECT count(*) FROM (SELECT token FROM object_instance WHERE token IS NOT NULL GROUP BY token HAVING bool_or(split = 'trainval') AND bool_or(split = 'test'))) AS cross_split_tokens, (SELECT count(*) FROM object_instance WHERE token IS NULL) AS null_tokens
