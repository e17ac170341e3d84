SELECT calibrated_sensor_token, count(DISTINCT token) AS captures, count(DISTINCT token) FILTER (WHERE is_key_frame) AS key_frames, make_timestamp(min(timestamp)) AS first_ts, make_timestamp(max(timestamp)) AS last_ts, CASE WHEN count(DISTINCT token) > 1 THEN ((max(timestamp) - min(timestamp)) / 1000.0) / (count(DISTINCT token) - 1) END AS mean_interval_ms FROM sample_data GROUP BY calibrated_sensor_token
