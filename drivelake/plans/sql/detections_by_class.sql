SELECT category, object, count(*) AS detections, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank FROM g_objects GROUP BY category, object
