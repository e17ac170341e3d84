SELECT calibrated_sensor_token, timestamp, count(DISTINCT token) AS captures FROM sample_data GROUP BY calibrated_sensor_token, timestamp HAVING count(DISTINCT token) >= 2
