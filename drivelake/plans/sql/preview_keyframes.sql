SELECT CAST(row_number() OVER (ORDER BY timestamp_sample_data NULLS FIRST, sample_token NULLS FIRST, ego_pose_token NULLS FIRST, logfile NULLS FIRST, scene_name NULLS FIRST) AS INTEGER) AS position, * FROM g_samples ORDER BY position LIMIT 20
