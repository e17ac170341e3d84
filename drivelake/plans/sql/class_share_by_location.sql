SELECT location, category, count(*) AS detections, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share, CAST(rank() OVER (PARTITION BY location ORDER BY count(*) DESC) AS INTEGER) AS rank FROM g_detections GROUP BY location, category
