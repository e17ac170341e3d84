SELECT location, category, detections, rank FROM (SELECT location, category, count(*) AS detections, CAST(rank() OVER (PARTITION BY location ORDER BY count(*) DESC) AS INTEGER) AS rank FROM g_detections GROUP BY location, category) WHERE rank <= 3
