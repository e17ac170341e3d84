SELECT location, count(*) AS detections, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank FROM g_detections GROUP BY location
