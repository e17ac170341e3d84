SELECT s.token AS sample_token, s.timestamp AS sample_timestamp, count(DISTINCT d.token) AS key_frames, max(d.timestamp) - min(d.timestamp) AS spread_us, min(d.timestamp) - s.timestamp AS first_offset_us, max(d.timestamp) - s.timestamp AS last_offset_us FROM (SELECT DISTINCT token, timestamp FROM scene_sample WHERE timestamp IS NOT NULL) s JOIN sample_data d ON d.sample_token = s.token AND d.is_key_frame GROUP BY s.token, s.timestamp
