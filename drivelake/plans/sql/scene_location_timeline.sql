SELECT g.location, CAST(timezone(CASE split_part(g.location, '-', 1) WHEN 'boston' THEN 'America/New_York' WHEN 'singapore' THEN 'Asia/Singapore' END, timezone('UTC', g.timestamp_sample_data)) AS DATE) AS local_date, count(DISTINCT p.scene_token) AS scenes, min(g.timestamp_sample_data) AS first_capture, max(g.timestamp_sample_data) AS last_capture FROM g_samples g JOIN (SELECT DISTINCT token, scene_token FROM scene_sample) p ON g.sample_token = p.token GROUP BY 1, 2
