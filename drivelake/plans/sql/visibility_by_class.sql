SELECT category, sum(lower_visibility + higher_visibility) / (2.0 * count(*)) AS mean_visibility, count(*) AS detections, CAST(rank() OVER (ORDER BY sum(lower_visibility + higher_visibility) / (2.0 * count(*)) ASC) AS INTEGER) AS rank FROM g_objects GROUP BY category
