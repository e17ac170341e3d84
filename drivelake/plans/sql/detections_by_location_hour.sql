SELECT CAST(grouping(location) + grouping(local_hour) AS INTEGER) AS level, location, local_hour, count(*) AS detections FROM g_detections GROUP BY ROLLUP (location, local_hour)
