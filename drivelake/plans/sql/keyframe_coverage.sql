SELECT s.token AS sample_token, count(DISTINCT d.token) FILTER (WHERE d.is_key_frame) AS key_frames, count(DISTINCT d.calibrated_sensor_token) FILTER (WHERE d.is_key_frame) AS sensors, count(DISTINCT d.token) FILTER (WHERE NOT d.is_key_frame) AS sweeps, count(DISTINCT d.token) FILTER (WHERE d.token IS NOT NULL AND d.is_key_frame IS NULL) AS unknown FROM (SELECT DISTINCT token FROM scene_sample WHERE token IS NOT NULL) s LEFT JOIN sample_data d ON d.sample_token = s.token GROUP BY s.token
