SELECT CAST(grouping(city) + grouping(zone) AS INTEGER) AS level, city, zone, count(*) AS detections FROM (SELECT split_part(location, '-', 1) AS city, CASE WHEN strpos(location, '-') > 0 THEN split_part(location, '-', 2) END AS zone FROM g_detections) GROUP BY ROLLUP (city, zone)
