SELECT location, lower_visibility, higher_visibility, count(*) AS detections, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share FROM g_detections GROUP BY location, lower_visibility, higher_visibility
