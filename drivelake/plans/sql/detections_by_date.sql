SELECT location, CAST(timezone(CASE split_part(location, '-', 1) WHEN 'boston' THEN 'America/New_York' WHEN 'singapore' THEN 'Asia/Singapore' END, timezone('UTC', captured_at)) AS DATE) AS local_date, count(*) AS detections FROM g_detections GROUP BY 1, 2
