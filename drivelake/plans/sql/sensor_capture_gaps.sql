SELECT calibrated_sensor_token, token, previous_token, gap_us FROM (SELECT calibrated_sensor_token, token, lag(token) OVER w AS previous_token, timestamp - lag(timestamp) OVER w AS gap_us FROM (SELECT DISTINCT calibrated_sensor_token, token, timestamp FROM sample_data WHERE timestamp IS NOT NULL) WINDOW w AS (PARTITION BY calibrated_sensor_token ORDER BY timestamp, token)) WHERE gap_us > 1000000
