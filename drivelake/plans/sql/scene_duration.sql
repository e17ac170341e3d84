SELECT scene_token, count(DISTINCT token) AS samples, make_timestamp(min(timestamp)) AS first_ts, make_timestamp(max(timestamp)) AS last_ts, (max(timestamp) - min(timestamp)) / 1000000.0 AS duration_s FROM scene_sample WHERE scene_token IS NOT NULL GROUP BY scene_token
