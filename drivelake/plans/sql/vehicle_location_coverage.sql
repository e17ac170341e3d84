SELECT vehicle, location, count(DISTINCT logfile) AS logs, count(DISTINCT scene_name) AS scenes,
       count(DISTINCT ego_pose_token) AS key_frames, min(timestamp_sample_data) AS first_capture,
       max(timestamp_sample_data) AS last_capture
FROM g_samples GROUP BY vehicle, location
