SELECT location, count(*) FILTER (WHERE coalesce(num_lidar_pts, 0) <= 0 AND coalesce(num_radar_pts, 0) <= 0) AS unseen, count(*) AS detections, count(*) FILTER (WHERE coalesce(num_lidar_pts, 0) <= 0 AND coalesce(num_radar_pts, 0) <= 0) / count(*) AS unseen_rate, CAST(rank() OVER (ORDER BY count(*) FILTER (WHERE coalesce(num_lidar_pts, 0) <= 0 AND coalesce(num_radar_pts, 0) <= 0) / count(*) DESC) AS INTEGER) AS rank FROM g_detections GROUP BY location
