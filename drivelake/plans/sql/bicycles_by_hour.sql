SELECT local_hour, count(*) AS detections, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank FROM g_detections WHERE category = 'vehicle.bicycle' GROUP BY local_hour
